"""Reference SQL: an independent statement of what each result holds.

Each ``<result>.sql`` file beside the operator that computes it is written
for DuckDB over views named like the input tables (``onboarding_merchants``,
``funnel_steps`` and so on).  The test suite runs both and compares rows.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Result name to SQL text, for every reference query in the package."""
    out: dict[str, str] = {}
    root = resources.files("funnelscope")
    for folder in [root] + [p for p in root.iterdir() if p.is_dir()]:
        for f in folder.iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return dict(sorted(out.items()))
