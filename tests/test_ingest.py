"""Feed adapters on small made-up payloads, odd rows included.

All bodies, names and hosts below are invented for the test."""

import json
from datetime import date, datetime


from jobleads.plans import ingest as IG
from jobleads.sources import feeds as FD

PAYLOAD_SCHEMA = (
    "source_seq long, request_seq long, type string, run_date date, attempt int, fetched_at timestamp, "
    "status int, body string, request_url string"
)
SOURCE_SCHEMA = (
    "source_seq long, name string, type string, enabled boolean, trust_score int, source_type_label string, "
    "categories array<string>, industries array<string>, queries array<string>, request_limit int, max_pages int, "
    "url string, title_format string, default_location string, default_company string, board string, "
    "company_name string, company_domain string, company_website string, "
    "company_meta struct<company_domain:string,company_website:string,headcount_bucket:string,"
    "headcount_estimate:string,hq_country:string,company_type:string,target_market_fit:string>"
)
D = date(2024, 1, 31)
T0 = datetime(2024, 1, 31, 1, 0)


def _sources(spark):
    rows = [
        dict(source_seq=1, name="Remotive", type="remotive_api", categories=["a", "b"]),
        dict(source_seq=2, name="OK", type="remoteok_api"),
        dict(source_seq=3, name="Arbeit", type="arbeitnow_api", max_pages=3),
        dict(source_seq=4, name="Feed", type="rss", title_format="company_colon_title"),
        dict(source_seq=5, name="Board", type="greenhouse", board="acme", company_name="Acme"),
        dict(source_seq=6, name="Off", type="lever", enabled=False, board="off"),
        dict(source_seq=7, name="Odd", type="workable"),
    ]
    cols = [c.split()[0] for c in SOURCE_SCHEMA.split(", ") if c.split()[0] in (
        "source_seq", "name", "type", "enabled", "trust_score", "source_type_label", "categories", "industries",
        "queries", "request_limit", "max_pages", "url", "title_format", "default_location", "default_company",
        "board", "company_name", "company_domain", "company_website", "company_meta")]
    tuples = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(tuples, SOURCE_SCHEMA)


def _payloads(spark):
    remotive = json.dumps({"jobs": [
        {"id": 11, "title": "Backend Engineer", "company_name": "Acme", "candidate_required_location": "Worldwide",
         "url": "https://r.example/1", "publication_date": "2024-01-20T10:00:00", "description": "<p>Hi</p>",
         "job_type": "full_time"},
        "not an object",
        {"id": 0, "title": ["A", "B"], "company_name": None},
    ]})
    remoteok = json.dumps([{"legal": "x"}, {"id": "5", "position": "Dev", "epoch": 1706000000000, "location": "Anywhere"}])
    page1 = json.dumps({"data": [{"slug": "s1", "title": "T1", "remote": True, "created_at": 1706000000},
                                 {"slug": "s2", "title": "T2", "remote": False}]})
    page2 = json.dumps({"data": []})
    page3 = json.dumps({"data": [{"slug": "s3", "title": "T3", "remote": True}]})
    rss = ('<?xml version="1.0"?><rss><channel><item><title>Acme: Lead: Dev</title><link>https://f.example/1</link>'
           '<pubDate>Sat, 06 Jan 2024 09:33:23 -0500</pubDate></item><item><title>No colon</title></item></channel></rss>')
    gh = json.dumps({"jobs": [{"id": 9, "title": "SRE", "location": {"name": "Remote"}, "absolute_url": "https://g.example/9",
                               "updated_at": "2023-12-30T06:53:12+02:00", "content": "&lt;b&gt;x&lt;/b&gt;"}]})
    rows = [
        (1, 1, "remotive_api", D, 1, T0, 500, "oops", "u"),
        (1, 1, "remotive_api", D, 2, T0, 200, remotive, "u"),
        (1, 1, "remotive_api", D, 2, T0, 200, remotive, "u"),
        (1, 2, "remotive_api", D, 1, T0, 200, '{"jobs": [', "u"),
        (2, 1, "remoteok_api", D, 1, T0, 200, remoteok, "u"),
        (3, 1, "arbeitnow_api", D, 1, T0, 200, page1, "u"),
        (3, 2, "arbeitnow_api", D, 1, T0, 200, page2, "u"),
        (3, 3, "arbeitnow_api", D, 1, T0, 200, page3, "u"),
        (4, 1, "rss", D, 1, T0, 200, rss, "u"),
        (5, 1, "greenhouse", D, 1, T0, 200, gh, "u"),
        (6, 1, "lever", D, 1, T0, None, None, "u"),
        (7, 1, "workable", D, 1, T0, 200, "{}", "u"),
    ]
    return spark.createDataFrame(rows, PAYLOAD_SCHEMA)


def test_payload_scan_reasons(spark):
    got = {(r.source_seq, r.request_seq): (r.reason, r.items, r.attempt) for r in FD.payload_scan(_payloads(spark)).collect()}
    assert got[(1, 1)] == ("ok", 3, 2)
    assert got[(1, 2)] == ("malformed", None, 1)
    assert got[(2, 1)] == ("ok", 1, 1)
    assert got[(3, 2)] == ("ok", 0, 1)
    assert got[(4, 1)] == ("ok", 2, 1)
    assert got[(6, 1)][0] == "no_response"
    assert got[(7, 1)][0] == "unsupported_type"


def test_ingest_rows(spark):
    out = IG.ingest_from(_payloads(spark), _sources(spark)).collect()
    by = {(r.source_seq, r.request_seq, r.item_pos): r for r in out}
    # Remotive: the retry answers; the replayed copy counts once; a non-object item is skipped.
    assert [k for k in by if k[0] == 1] == [(1, 1, 0), (1, 1, 2)] or sorted(k for k in by if k[0] == 1) == [(1, 1, 0), (1, 1, 2)]
    r = by[(1, 1, 0)]
    assert (r.company, r.title, r.description, r.ats_job_id, r.source, r.trust_score) == ("Acme", "Backend Engineer", "Hi", "11", "Remotive", 0)
    assert r.posted == datetime(2024, 1, 20, 10, 0) and str(r.posted_day) == "2024-01-20"
    assert by[(1, 1, 2)].title == "A, B" and by[(1, 1, 2)].ats_job_id == ""
    # RemoteOK skips the first element; epoch above 1e12 is milliseconds.
    assert by[(2, 1, 1)].posted == datetime(2024, 1, 23, 8, 53, 20)
    # Arbeitnow: remote items only, nothing after the first empty page.
    assert sorted(k for k in by if k[0] == 3) == [(3, 1, 0)]
    # RSS splits at the first colon only.
    assert (by[(4, 1, 0)].company, by[(4, 1, 0)].title, by[(4, 1, 0)].location) == ("Acme", "Lead: Dev", "Remote")
    assert (by[(4, 1, 1)].company, by[(4, 1, 1)].title) == ("", "No colon")
    assert str(by[(4, 1, 0)].posted_day) == "2024-01-06"
    # Greenhouse: board company, object location, escaped markup without brackets stays.
    g = by[(5, 1, 0)]
    assert (g.company, g.location, g.description) == ("Acme", "Remote", "&lt;b&gt;x&lt;/b&gt;")
    # Disabled and unsupported sources add nothing.
    assert not [k for k in by if k[0] in (6, 7)]


def test_manifest(spark):
    m = {(r.source_seq, r.request_seq): (r.param, r.request_limit) for r in IG.manifest_from(_sources(spark)).collect()}
    assert m[(1, 1)] == ("a", 500) and m[(1, 2)] == ("b", 500)
    assert [k for k in m if k[0] == 3] == [(3, 1), (3, 2), (3, 3)]
    assert m[(7, 1)] == ("", None)
    assert (6, 1) not in m
