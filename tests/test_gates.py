"""Sixteen made-up postings that pass or fail each gate, from score to final order."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from jobleads.operators import qualify as Q
from jobleads.plans import leads
from jobleads.sources import tables as TB

NOW = datetime(2024, 1, 31, tzinfo=timezone.utc)
SCHEMA = (
    "item_seq long, source_seq long, request_seq long, run_date date, landed_at timestamp, source string, source_type string, "
    "trust_score int, company string, title string, location string, url string, posted timestamp, posted_day date, "
    "description string, job_type string, ats_job_id string, company_meta struct<company_domain: string, company_website: string, "
    "headcount_bucket: string, headcount_estimate: string, hq_country: string, company_type: string, target_market_fit: string>"
)
SOURCES = {  # trust, company facts, host
    1: (10, ("acme.example", "", "10 to 50", "", "United States", "SaaS", "yes"), "ats.example.com"),
    2: (10, ("bigco.example", "", "201 to 500", "", "France", "SaaS", "yes"), "ats.example.com"),
    3: (6, None, "jobs.example.org"),
    4: (5, None, "feed.example.net"),
    5: (4, None, "feed.example.net"),
    6: (10, ("huge.example", "", "501 plus", "", None, None, None), "ats.example.com"),
}
POSTINGS = [  # source, what differs, score (None: not asserted), tier, first gate that fails
    (1, {"title": "Senior Backend Engineer"}, 100, "A_STRICT", ""),
    (1, {"title": "Backend Engineer II"}, 100, "A_STRICT", ""),
    (2, {"company": "Bigco", "title": "Data Engineer", "age": None}, 90, "B_VOLUME", ""),
    (3, {"company": "Beta", "title": "DevOps Engineer", "age": 30}, 73, "B_VOLUME", ""),
    (3, {"company": "Gamma", "title": "DevOps Engineer", "age": 30}, 73, "B_VOLUME", ""),
    (3, {"age": 31}, None, None, "fresh"),
    (4, {"company": "Delta", "age": 14}, 72, "B_VOLUME", ""),
    (4, {"age": 15}, 70, "DROP", "tier_ok"),
    (5, {}, 75, "B_VOLUME", "trusted"),
    (6, {}, None, None, "headcount_ok"),
    (1, {"url": ""}, None, None, "url_ok"),
    (3, {"company": "Acme Staffing"}, None, None, "not_agency"),
    (1, {"title": "Sales Engineer"}, None, None, "core_role"),
    (1, {"title": "Junior Backend Engineer"}, None, None, "not_junior"),
    (1, {"location": "Berlin"}, None, None, "unrestricted"),
    (1, {"location": "Remote"}, None, None, "worldwide"),
]


@pytest.fixture(scope="module")
def postings(spark):
    rows = []
    for n, (source, changes, *_) in enumerate(POSTINGS, 1):
        trust, facts, host = SOURCES[source]
        p = {"company": "Acme", "title": "Backend Engineer", "location": "Worldwide", "url": f"https://{host}/{n}", "age": 3} | changes
        posted = None if p["age"] is None else NOW - timedelta(days=p["age"])
        rows.append((n, source, 1, NOW.date(), NOW, f"s{source}", "rss", trust, p["company"], p["title"], p["location"], p["url"],
                     posted, posted and posted.date(), "Build things.", "", "", facts))
    return spark.createDataFrame(rows, SCHEMA)


def test_scores_tiers_and_gates(postings):
    found = {r.item_seq: r for r in Q.featurize(postings).collect()}
    for n, (_, changes, score, tier, gate) in enumerate(POSTINGS, 1):
        assert found[n].first_failed == gate, (n, changes)
        if score:
            assert (found[n].icp_score, found[n].quality_tier) == (score, tier), (n, changes)
    assert found[1].raw_score == 115 and found[3].days_old == 999
    assert found[4].score_reasons == (
        "proven remote worldwide +30 | no country restriction found +15 | headcount not strict +5 | "
        "core engineering role +15 | posted within 30 days +2 | trusted remote board +6"
    )


def test_each_gate_alone_decides(postings):
    """The quick path, which runs cheap gates first, keeps the same postings."""
    kept = {r.item_seq for r in Q.featurize_passing(postings).select("item_seq").collect()}
    assert kept == {n for n, p in enumerate(POSTINGS, 1) if p[-1] == ""}


def test_final_list(spark, postings, tmp_path):
    """Duplicates go and the best lead comes first."""
    postings.write.parquet(f"{tmp_path}/job_postings.parquet")
    suffixes = [(s, "generic", 1, NOW.date()) for s in ("com", "example", "net", "org")]
    spark.createDataFrame(suffixes, "suffix string, kind string, labels int, added_on date").write.parquet(f"{tmp_path}/domain_suffixes.parquet")
    ranked = leads.ranked_leads(spark, str(tmp_path)).collect()
    assert sorted((r.lead_rank, r.job_url.rsplit("/", 1)[1]) for r in ranked) == [(1, "1"), (2, "3"), (3, "4"), (4, "7")]


def test_gates_read_verdicts_instead_of_searching_again(spark, small_folder):
    postings = TB.job_postings(spark, small_folder)
    plan = Q.featurize_passing(postings)._jdf.queryExecution().optimizedPlan().toString()
    filters = [line for line in plan.split("\n") if line.strip(" :+-").startswith("Filter")]
    assert len(filters) >= 4 and not any("exists(" in line for line in filters)
    # Of the filters that need no text, the last line holds the first to run.
    assert "trust_score" in filters[-1] and "headcount_bucket" in filters[-1]


def test_missing_values_and_repeated_rows_pass_as_gate_by_gate(spark, small_folder):
    postings = TB.job_postings(spark, small_folder)
    odd = postings.unionByName(postings)
    for field in ("trust_score", "posted", "company_meta", "company", "title", "location", "url", "description"):
        odd = odd.unionByName(postings.withColumn(field, F.lit(None).cast(postings.schema[field].dataType)))
    every = Q.featurize(odd)
    passing = every.where(" and ".join(Q.GATES))
    rows = lambda df: sorted(map(str, df.select("item_seq", *Q.FEATURE_FIELDS).collect()))
    want = rows(passing)
    assert want and rows(Q.featurize_passing(odd)) == want
