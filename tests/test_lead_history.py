"""The backfilled lists against one daily run after the other."""

import os

from pyspark.sql import functions as F

from jobleads.functions.text import url_key
from jobleads.plans import ingest, run
from jobleads.sources import feeds
from jobleads.sources import tables as TB


def test_reading_the_history_joins_and_parses_nothing(spark, small_folder, tmp_path):
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan(run.lead_history_to(spark, small_folder, str(tmp_path)))
    payloads, sources = TB.feed_payloads(spark, small_folder), TB.feed_sources(spark, small_folder)
    once = ingest.ingest_from(payloads, sources, ("run_date", *feeds.REQUEST), once=True)
    assert "parse_json" not in plan(once).lower()
    each = ingest.ingest_from(payloads, sources, ("run_date", *feeds.REQUEST))
    assert sorted(map(str, once.collect())) == sorted(map(str, each.select(*once.columns).collect()))


def test_leads_of_repeated_catalog_rows_keep_their_own_ranks(spark, small_folder):
    payloads, sources, suffixes = TB.feed_payloads(spark, small_folder), TB.feed_sources(spark, small_folder), TB.domain_suffixes(spark, small_folder)
    # Responses without a run date belong to no list.
    undated = payloads.withColumn("run_date", F.lit(None).cast("date"))
    once = run.leads_by_run(payloads.unionByName(undated), sources, suffixes).collect()
    twice = run.leads_by_run(payloads, sources.unionByName(sources), suffixes).collect()
    assert len(twice) > len(once) > 0 and len(twice) % len(once) == 0
    ranks = {}
    for r in twice:
        ranks.setdefault(r.run_date, []).append(r.lead_rank)
    assert all(sorted(found) == list(range(1, len(found) + 1)) for found in ranks.values())
    assert {(r.run_date, r.job_url, r.new_job, r.last_listed) for r in once} == {(r.run_date, r.job_url, r.new_job, r.last_listed) for r in twice}
