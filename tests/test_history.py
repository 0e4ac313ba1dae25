"""Job and source histories against plain-Python models over the same tables."""

import os
from collections import defaultdict
from datetime import date

import pytest
from pyspark.sql import functions as F

from jobleads.functions.text import url_key
from jobleads.plans import history

TEXTS = ("company", "title", "location", "description")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def landed(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    postings = spark.read.parquet(f"{folder}/job_postings.parquet")
    rows = postings.withColumn("url_key", url_key(F.col("url"))).collect()
    return folder, postings, list({r.item_seq: r for r in rows}.values())


def by_job(rows):
    jobs = defaultdict(list)
    for r in rows:
        if r.url:
            jobs[r.source_seq, r.url_key].append(r)
    return jobs


def test_latest_postings(spark, landed):
    folder, postings, rows = landed
    expected = {}
    for job, versions in by_job(rows).items():
        best = max(versions, key=lambda r: (r.run_date, r.landed_at, r.item_seq))
        expected[job] = (best.item_seq, best.run_date, min(r.run_date for r in versions), len(versions), best.title, best.description)
    found = history.latest_postings(spark, folder).collect()
    assert len(found) == len(expected)
    assert {(r.source_seq, r.url_key): (r.item_seq, r.run_date, r.first_run_date, r.versions, r.title, r.description) for r in found} == expected


def test_run_dates_merge_in_any_order_and_again(spark, landed):
    _, postings, _ = landed
    whole = history.jobs_by_run(postings)
    early, late = (history.jobs_by_run(postings.where(c)) for c in ("run_date < '2024-01-15'", "run_date >= '2024-01-15'"))
    merged = history.merge_runs(history.merge_runs(late, early), late)
    assert sorted(merged.select(whole.columns).collect()) == sorted(whole.collect())


def test_stored_jobs_take_one_date_after_the_other(spark, landed, tmp_path):
    _, postings, _ = landed
    whole = history.jobs_by_run(postings)
    for part in ("run_date < '2024-01-15' and item_seq % 2 = 0", "run_date >= '2024-01-10'", "run_date < '2024-01-15'"):
        stored = history.merge_landed(postings.where(part), str(tmp_path))  # the last one puts right what the first left out
    assert sorted(stored.select(whole.columns).collect()) == sorted(whole.collect())


def test_posting_history(spark, landed):
    folder, _, rows = landed
    runs = defaultdict(set)
    for r in rows:
        runs[r.source_seq].add(r.run_date)
    expected = []
    for (source, key), versions in by_job(rows).items():
        newest = {}
        for r in sorted(versions, key=lambda r: (r.landed_at, r.item_seq)):
            newest[r.run_date] = r
        content, number = None, 0
        for day in sorted(runs[source]):
            now = newest.get(day)
            texts = now and tuple(now[c] for c in TEXTS)
            if content is not None and texts != content:
                expected[-1][4:6] = [day, "changed" if now else "gone"]
            if now and texts != content:
                number += 1
                expected.append([source, key, number, day, None, "open", now.item_seq, *texts])
            content = texts
    found = [list(r) for r in history.posting_history(spark, folder).collect()]
    order = lambda r: r[:3]
    assert sorted(found, key=order) == sorted(expected, key=order)


def test_source_outages(spark):
    day = lambda n: date(2024, 1, n)
    responses = [(1, day(1), "ok"), (1, day(3), "http_500"), (1, day(3), "ok"), (1, day(7), "malformed"), (1, day(8), "ok"),
                 (1, day(9), "no_response"), (2, day(1), "ok")]
    found = history.outages_from(
        spark.createDataFrame(responses, "source_seq long, run_date date, reason string"),
        spark.createDataFrame([(1, day(1)), (1, day(8)), (2, day(1)), (2, day(1))], "source_seq long, run_date date"),
    )
    assert sorted(map(tuple, found.collect())) == [
        (1, day(3), day(7), 2, ["http_500", "malformed", "ok"], False),
        (1, day(9), day(9), 1, ["no_response"], True),
    ]
