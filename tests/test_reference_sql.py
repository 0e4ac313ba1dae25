"""Queries compared with their reference SQL run by DuckDB over the same tables."""

import os

import duckdb
import pytest

from jobleads.plans import postings as P

CASES = [
    ("replay_dedup", P.replay_dedup, P.REPLAY_COPIES_SQL, ["item_seq", "source_seq", "request_seq", "url", "title", "copies"]),
    ("late_landings", P.late_landings, P.LATE_LANDINGS_SQL, ["run_date", "postings", "late", "max_delay_hours"]),
    ("posting_age", P.posting_age, P.POSTING_AGE_SQL, ["item_seq", "days_old"]),
]


@pytest.mark.parametrize("name,query,sql,cols", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, data_root, scale, name, query, sql, cols):
    folder = os.path.join(data_root, scale)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"CREATE VIEW job_postings AS SELECT * FROM read_parquet('{folder}/job_postings.parquet')")
    expected = sorted(tuple(r) for r in con.execute(f"SELECT {', '.join(cols)} FROM ({sql})").fetchall())
    got = sorted(tuple(r[c] for c in cols) for r in query(spark, folder).collect())
    assert got == expected
