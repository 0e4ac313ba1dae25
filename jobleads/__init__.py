"""Spark job-feed qualification engine.

Turns landed job-board and applicant-tracking-system payloads into a ranked,
deduplicated list of engineering openings that are provably remote
worldwide, with per-source statistics.  Every stage is a DataFrame
transformation.
"""

__all__ = ["rules"]
