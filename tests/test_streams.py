"""Streams against the batch jobs: after every batch, after restarts, with late rows, retries and replays."""

import os

import pytest
from pyspark.sql import functions as F

from jobleads.plans import ingest, leads
from jobleads.sources import tables as TB
from jobleads.streaming import ingest as stream_ingest
from jobleads.streaming import rank, windows


@pytest.fixture
def landing(spark, data_root, tmp_path):
    """Lands parts of a table in a new folder, one call after the other."""
    source, folder = os.path.join(data_root, "sf0.01"), str(tmp_path / "landed")
    for name in ("feed_sources", "domain_suffixes"):
        TB.read_table(spark, source, name).write.parquet(f"{folder}/{name}.parquet")

    def land(table, condition, files=1):
        TB.read_table(spark, source, table).where(condition).repartition(files).write.mode("append").parquet(f"{folder}/{table}.parquet")
        return TB.read_table(spark, folder, table)

    return folder, land


def rows(df):
    return sorted(map(str, df.collect()))


def test_ingest_with_late_retries(spark, landing, tmp_path):
    folder, land = landing
    target, sources = str(tmp_path / "stream"), TB.feed_sources(spark, folder)
    # Second attempts come before, with and after the first ones; some rows land twice.
    steps = ["attempt = 2 and request_seq % 3 = 0 or attempt = 1 and request_seq % 3 = 1", "attempt = 1 and request_seq % 3 <> 1", "attempt = 2", "true"]
    for step in steps:
        landed = land("feed_payloads", step, files=3)
        stream_ingest.ingest_landed(spark, folder, target, files_per_batch=2)
        got = stream_ingest.ingested_postings(spark, target)
        assert rows(got) == rows(ingest.ingest_from(landed, sources).select(*got.columns)), step
    bad = stream_ingest.quarantined_responses(spark, target)
    assert not bad.isEmpty() and bad.where("reason is null or reason = 'ok'").isEmpty()


def test_empty_page_that_a_retry_fills(spark, tmp_path):
    """Pages after an empty one come back once a later attempt fills it (feed made up for the test)."""
    folder, target = str(tmp_path / "landed"), str(tmp_path / "stream")
    like = os.environ["TEST_DATA_DIR"] + "/sf0.001"
    source = TB.feed_sources(spark, like).limit(1).withColumns({"source_seq": F.lit(1).cast("long"), "type": F.lit("arbeitnow_api"), "enabled": F.lit(True)})
    source.write.parquet(f"{folder}/feed_sources.parquet")
    page = '{{"data": [{{"slug": "{0}", "title": "Engineer {0}", "remote": true}}]}}'
    responses = [(1, 1, page.format("a")), (2, 1, '{"data": []}'), (3, 1, page.format("c")), (2, 2, page.format("b"))]
    titles = []
    for request, attempt, body in responses:
        TB.read_table(spark, like, "feed_payloads").limit(1).withColumns({
            "source_seq": F.lit(1).cast("long"), "request_seq": F.lit(request).cast("long"), "type": F.lit("arbeitnow_api"), "attempt": F.lit(attempt),
            "status": F.lit(200), "body": F.lit(body)}).write.mode("append").parquet(f"{folder}/feed_payloads.parquet")
        stream_ingest.ingest_landed(spark, folder, target)
        titles.append("".join(sorted(r.title[-1] for r in stream_ingest.ingested_postings(spark, target).collect())))
    assert titles == ["a", "a", "a", "abc"]


def test_windows_count_late_rows_and_no_replays(spark, landing, tmp_path):
    folder, land = landing
    target = str(tmp_path / "stream")
    for step in ("run_date >= '2024-01-10'", "run_date < '2024-01-10'", "item_seq % 5 = 0"):
        landed = land("job_postings", step, files=2)
        windows.count_landed(spark, folder, target, files_per_batch=1)
        expected = {}
        for r in {r.item_seq: r for r in landed.select("item_seq", "source_seq", "run_date", "landed_at").collect()}.values():
            counts = expected.setdefault((r.source_seq, r.landed_at.replace(minute=0, second=0, microsecond=0)), [0, 0])
            counts[0] += 1
            counts[1] += r.run_date < r.landed_at.date()
        found = {(r.source_seq, r.window_start): [r.postings, r.late] for r in windows.window_counts(spark, target).collect()}
        assert found == expected


def test_ranked_list_after_every_batch(spark, landing, tmp_path):
    folder, land = landing
    target = str(tmp_path / "stream")
    # The best leads come last, so that they displace kept ones; some rows land twice.
    for step in ("item_seq % 3 = 0 and trust_score < 9", "item_seq % 3 > 0 and trust_score < 9", "trust_score >= 9 or item_seq % 4 = 0"):
        land("job_postings", step)
        rank.rank_landed(spark, folder, target)
        got = rank.published_list(spark, target).select(*rank.PUBLISHED)
        want = leads.ranked_all(spark, folder).select(*rank.PUBLISHED)
        assert rows(got) == rows(want), step
    assert got.count() > 5
