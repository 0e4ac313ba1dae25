"""Column expressions: text cleaning, keys, evidence search, dates, similarity."""
