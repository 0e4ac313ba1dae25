"""DataFrame operators: classification, scoring, gates, identity, dedup, ranking, reports."""
