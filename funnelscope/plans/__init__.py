"""Composite results built from the operators: insights, scorecards, summaries, runs."""
