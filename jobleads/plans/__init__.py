"""Query plans: each function takes (spark, folder) and returns a DataFrame.

``folder`` holds the landed tables as ``<name>.parquet``."""
