"""Adapters, catalog, company facts, duplicates, statistics and run figures on small tables made up for these tests."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import types as T

from jobleads.plans import catalog, ingest, postings
from jobleads.sources import tables as TB

DAY = date(2024, 1, 31)
NOW = datetime(2024, 1, 31, tzinfo=timezone.utc)
FACTS = ("company_domain", "company_website", "headcount_bucket", "headcount_estimate", "hq_country", "company_type", "target_market_fit")
WORLDWIDE = {"title": "Backend Engineer", "location": "Worldwide"}

SOURCES = [
    dict(source_seq=1, name="Geo", type="jobicy_api", trust_score=6, source_type_label="board"),
    dict(source_seq=2, type="himalayas_api", trust_score=6),
    dict(source_seq=3, name="Lev", type="lever", trust_score=10, board="levboard", company_domain="lev.example",
         company_meta=("", "https://www.lev.example/jobs", "10 to 50", None, "Canada", "SaaS", "yes")),
    dict(source_seq=4, name="Ash", type="ashby", trust_score=10, company_name="Ash Inc", board="x"),
    dict(source_seq=5, name="Off", type="lever", enabled=False),
    dict(source_seq=6, name="Geo", type="workable", enabled=True),
    dict(source_seq=7, name="Geo ", type="greenhouse", company_website="www.geo.example"),
]
BODIES = {
    1: {"jobs": [{"id": 0, "companyName": "Acme", "jobTitle": "Backend Engineer", "jobGeo": ["USA", "Canada"], "url": "https://a.example/1",
                  "pubDate": "2024-01-30 10:00:00", "jobDescription": "<p>x</p>", "jobType": ["full-time", "remote"]}, "no object"]},
    2: {"jobs": [{"id": "h1", "companyName": "", "company": {"name": "Nested"}, "title": "Data Engineer", "locationRestrictions": [], "location": "Worldwide",
                  "applicationLink": None, "jobUrl": "https://h.example/1", "createdAt": 1706600000, "employmentType": "Contract"}]},
    3: [{"id": "l1", "text": "Backend Engineer", "categories": {"location": "", "allLocations": ["Worldwide", "Berlin"], "commitment": "Full"},
         "hostedUrl": "https://l.example/1", "createdAt": 1706600000000, "descriptionPlain": "", "description": "Plain"},
        {"id": "l2", "text": "Backend Engineer II", "categories": {"location": "Anywhere"}, "hostedUrl": "https://l.example/2", "createdAt": 1706600000000}],
    4: {"jobPostings": [{"id": 7, "title": "QA Engineer", "locationName": None, "location": {"name": "Remote"}, "applyUrl": "https://s.example/7",
                         "publishedAt": "2024-01-29T23:30:00-05:00", "descriptionHtml": "<b>Hi</b> &amp; bye", "employmentType": "FullTime"}]},
    6: {}, 7: {"jobs": []},
}


def rows_of(dicts, schema):
    return [tuple(d.get(f.name) for f in schema.fields) for d in dicts]


@pytest.fixture(scope="module")
def folder(spark, small_folder, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("landed"))
    schema = {name: TB.read_table(spark, small_folder, name).schema for name in TB.TABLES}
    payloads = [dict(source_seq=s, request_seq=1, type=next(x["type"] for x in SOURCES if x["source_seq"] == s), run_date=DAY, attempt=1,
                     fetched_at=NOW, status=200, body=json.dumps(b), request_url="u") for s, b in BODIES.items()]
    suffixes = [dict(suffix=s, kind="generic", labels=1, added_on=DAY) for s in ("example", "co.example")]
    post = lambda seq, source, **more: dict(
        item_seq=seq, source_seq=source, request_seq=1, run_date=DAY, landed_at=NOW, source=f"s{source}", source_type="rss", trust_score=10, company="Acme",
        url=f"https://jobs.acme.co.example/{seq}", posted=NOW - timedelta(days=3), posted_day=DAY, description="", job_type="", ats_job_id="") | WORLDWIDE | more
    landed = [
        post(1, 1), post(2, 3, url="https://JOBS.acme.co.example/1/?a=b", company="Bolt"), post(3, 3, title="Junior Backend Engineer"),
        post(4, 7, company="Zed Ltd.", url="https://nowhere", title="Data Engineer"), post(5, 99, company="", url=""),
        post(6, 3, company_meta=("meta.example", None, "10 to 50", None, "Canada", "SaaS", "yes"), title="Principal Data Engineer", url="https://m.example/6"),
        post(7, 3, company_meta=("", "https://www.web.co.example/x", None, None, None, None, None), title="Staff DevOps Engineer", url="https://m.example/7"),
    ]
    for name, rows in zip(TB.TABLES, (SOURCES, payloads, landed + landed[:2], suffixes)):
        assert isinstance(schema[name], T.StructType)
        spark.createDataFrame(rows_of(rows, schema[name]), schema[name]).write.parquet(f"{out}/{name}.parquet")
    return out


def test_adapters(spark, folder):
    names = ("item_pos", "company", "title", "location", "url", "description", "job_type", "ats_job_id")
    instant = datetime(2024, 1, 30, 7, 33, 20)
    want = {
        ingest.ingest_jobicy: [((0, "Acme", "Backend Engineer", "USA, Canada", "https://a.example/1", "x", "full-time, remote", ""), datetime(2024, 1, 30, 10))],
        ingest.ingest_himalayas: [((0, "Nested", "Data Engineer", "Worldwide", "https://h.example/1", "", "Contract", "h1"), instant)],
        ingest.ingest_lever: [((0, "levboard", "Backend Engineer", "Worldwide, Berlin", "https://l.example/1", "Plain", "Full", "l1"), instant),
                              ((1, "levboard", "Backend Engineer II", "Anywhere", "https://l.example/2", "", "", "l2"), instant)],
        ingest.ingest_ashby: [((0, "Ash Inc", "QA Engineer", "Remote", "https://s.example/7", "Hi & bye", "FullTime", "7"), datetime(2024, 1, 30, 4, 30))],
    }
    for adapter, rows in want.items():
        assert sorted((tuple(r[n] for n in names), r.posted) for r in adapter(spark, folder).collect()) == rows, adapter.__name__


def test_catalog(spark, folder):
    got = [tuple(r) for r in ingest.catalog_scan(spark, folder).orderBy("catalog_pos").collect()]
    assert got == [
        (1, 1, "Geo", "Geo", "jobicy_api", 6, "board"), (2, 2, None, "himalayas_api", "himalayas_api", 6, "himalayas_api"),
        (3, 3, "Lev", "Lev", "lever", 10, "lever"), (4, 4, "Ash", "Ash", "ashby", 10, "ashby"),
        (6, 5, "Geo", "Geo", "workable", 0, "workable"), (7, 6, "Geo ", "Geo ", "greenhouse", 0, "greenhouse"),
    ]


def test_flattened_kinds(spark, folder):
    got = {(r.source_seq, r.item_pos): (r.location_text, r.kind) for r in ingest.flatten_fields(spark, folder).collect()}
    assert got == {(1, 0): ("USA, Canada", "array"), (2, 0): ("Worldwide", "string"), (3, 0): ("Worldwide, Berlin", "array"),
                   (3, 1): ("Anywhere", "string"), (4, 0): ("Remote", "object")}


def test_source_statistics(spark, folder):
    got = {r.name: tuple(r)[1:] for r in ingest.source_stats(spark, folder).collect()}
    assert got == {  # attempted, ok, skipped, errored, raw, qualified, last failure
        "Geo": (2, 1, 1, 1, 1, 0, "unsupported_type"), "himalayas_api": (1, 1, 0, 0, 1, 1, ""), "Lev": (1, 1, 0, 0, 2, 2, ""),
        "Ash": (1, 1, 0, 0, 1, 0, ""), "Geo ": (1, 0, 1, 0, 0, 0, "no_jobs_or_blocked"),
    }


def test_company_facts_and_identity(spark, folder):
    facts = {r.item_seq: tuple(r)[2:] for r in postings.attach_company_meta(spark, folder).collect()}
    none = (None,) * 5
    assert facts[1] == ("", "") + none and facts[5] == ("", "") + none and facts[4] == ("", "www.geo.example") + none
    assert facts[3] == ("lev.example", "https://www.lev.example/jobs", "10 to 50", None, "Canada", "SaaS", "yes") and len(facts) == 7
    found = {r.item_seq: (r.company_domain, r.company_website) for r in postings.company_identity(spark, folder).collect()}
    assert found == {
        1: ("acme.co.example", "https://acme.co.example"), 2: ("acme.co.example", "https://acme.co.example"), 3: ("acme.co.example", "https://acme.co.example"),
        4: ("zed", ""), 5: ("", ""), 6: ("meta.example", "https://meta.example"), 7: ("web.co.example", "https://www.web.co.example/x"),
    }


def test_seniority_and_posted_date(spark, folder):
    level = {r.title: r.seniority for r in postings.seniority(spark, folder).collect()}
    assert level == {"Backend Engineer": "mid_or_unspecified", "Data Engineer": "mid_or_unspecified", "Junior Backend Engineer": "reject",
                     "Principal Data Engineer": "principal", "Staff DevOps Engineer": "staff"}
    assert {r.posted_date for r in postings.posted_date(spark, folder).collect()} == {"2024-01-31"}


def test_employers_to_add_and_facts_to_share(spark, folder):
    got = {r.employer_key: tuple(r)[1:] for r in catalog.catalog_candidates(spark, folder).collect()}
    assert got == {
        "acme": ("Acme", 3, 2, DAY, ["backend", "data engineering", "devops"], "https://jobs.acme.co.example/1"),
        "bolt": ("Bolt", 1, 1, DAY, ["backend"], "https://JOBS.acme.co.example/1/?a=b"), "zed": ("Zed Ltd.", 1, 1, DAY, ["data engineering"], "https://nowhere"),
    }


def test_enrichment(spark, folder, tmp_path):
    """The board of the same employer gives its facts to postings without any."""
    out = str(tmp_path)
    rows = TB.job_postings(spark, folder).where("item_seq in (1, 3, 6)").selectExpr("* except (company)", "if(item_seq = 3, 'LEVBOARD, Inc.', 'levboard') as company")
    rows.write.parquet(f"{out}/job_postings.parquet")
    for name in ("feed_sources", "domain_suffixes"):
        TB.read_table(spark, folder, name).write.parquet(f"{out}/{name}.parquet")
    got = sorted(map(tuple, catalog.lead_enrichment(spark, out).collect()))
    # Number 3 is a junior role; number 6 has facts of its own.  The headcount lifts number 1 by 15 points, country and kind by 15 more.
    assert got == [(1, 3, "B_VOLUME", "A_STRICT", 100, "lev.example"), (3, 3, "", "", 100, "lev.example")]


def test_fields_of_feeds(spark, folder):
    like = TB.feed_payloads(spark, folder).where("source_seq = 2")
    later = date(2024, 2, 2)
    rss = '<rss xmlns:dc="u"><channel><item id="1"><title>T</title><dc:date>d</dc:date><a>1</a><a><b>2</b></a></item><item><title/></item></channel></rss>'
    bodies = [
        (1, 1, "remoteok_api", DAY, '[{"legal": 1}, {"a": [1, "x", {"b": null}], "A": {"c.d": true}}, [[]], "text"]'),
        (2, 1, "remoteok_api", later, '[0, {"a": [2, 3], "a.b": {}}]'), (3, 1, "rss", DAY, rss), (4, 1, "lever", DAY, '[{"broken": '),
    ]
    made = spark.createDataFrame(bodies, "source_seq long, request_seq long, type string, run_date date, body string")
    payloads = made.crossJoin(like.select("attempt", "fetched_at", "status", "request_url"))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in catalog.fields_from(payloads.unionByName(payloads)).collect()}
    ok, one, both = "remoteok_api", (1, 1, DAY, DAY), (2, 2, DAY, later)
    assert got == {
        (ok, "", "object"): both, (ok, "", "array"): one, (ok, "", "string"): one, (ok, "[]", "array"): one, (ok, "a", "array"): both,
        (ok, "a[]", "number"): both, (ok, "a[]", "string"): one, (ok, "a[]", "object"): one, (ok, "a[].b", "null"): one, (ok, "A", "object"): one,
        (ok, "A.c.d", "boolean"): one, (ok, "a.b", "object"): (1, 1, later, later), ("rss", "", "object"): (2, 1, DAY, DAY),
        ("rss", "title", "string"): (2, 1, DAY, DAY), ("rss", "dc:date", "string"): one, ("rss", "a", "string"): one,
    }
