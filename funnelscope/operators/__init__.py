"""DataFrame-to-DataFrame operators of the funnel analytics."""
