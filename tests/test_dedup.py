"""Greedy dedup against a plain sequential model of the rule."""

import random

from jobleads.operators import dedup as DD
from jobleads.plans import impact

TITLES = [
    "backend engineer", "backend engineer i", "backend engineers", "backend engineer go", "frontend engineer",
    "frontend engineers", "data engineer", "data engineers", "date engineer", "platform engineer",
]


def _ratio(a, b):
    if not a and not b:
        return 100.0
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ch == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return 200.0 * prev[-1] / (len(a) + len(b))


def _sequential(rows):
    order = sorted(rows, key=lambda r: (-r["icp_score"], r["company"], r["source_seq"], r["request_seq"], r["item_seq"]))
    kept, urls = [], set()
    for r in order:
        if r["url_key"] in urls:
            continue
        if any(
            k["company_key"] == r["company_key"] and k["role_family"] == r["role_family"]
            and _ratio(k["title_key"], r["title_key"]) >= 92
            for k in kept
        ):
            continue
        urls.add(r["url_key"])
        kept.append(r)
    return sorted(r["item_seq"] for r in kept)


def _random_rows(rng, n):
    rows = []
    for i in range(n):
        rows.append(
            dict(
                item_seq=i,
                source_seq=rng.randint(1, 3),
                request_seq=rng.randint(1, 2),
                icp_score=rng.choice([90, 95, 100]),
                company=rng.choice(["Acme", "acme", "Beta", "Zed"]),
                url_key=f"https://j.example/{rng.randint(0, n // 2)}",
                company_key=rng.choice(["acme.example", "beta.example"]),
                role_family=rng.choice(["backend", "frontend"]),
                title_key=rng.choice(TITLES),
            )
        )
    return rows


SCHEMA = (
    "item_seq long, source_seq long, request_seq long, icp_score int, company string, url_key string, "
    "company_key string, role_family string, title_key string"
)


def test_greedy_matches_sequential_rule(spark):
    rng = random.Random(7)
    for trial in range(4):
        rows = _random_rows(rng, rng.randint(5, 40))
        df = spark.createDataFrame([tuple(r[c.split()[0]] for c in SCHEMA.split(", ")) for r in rows], SCHEMA)
        got = sorted(r.item_seq for r in DD.greedy_dedup(df).select("item_seq").collect())
        assert got == _sequential(rows), trial


def test_chain_keeps_both_ends(spark):
    # a~b and b~c but not a~c: the sequential rule keeps a and c.
    rows = [
        (1, 1, 1, 100, "A", "u1", "k", "backend", "backend engineer"),
        (2, 1, 1, 99, "A", "u2", "k", "backend", "backend engineers"),
        (3, 1, 1, 98, "A", "u3", "k", "backend", "backend engineerss"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = sorted(r.item_seq for r in DD.greedy_dedup(df).collect())
    assert got == _sequential([dict(zip([c.split()[0] for c in SCHEMA.split(", ")], r)) for r in rows])


def test_title_drop_does_not_claim_url(spark):
    rows = [
        (1, 1, 1, 100, "A", "u1", "k", "backend", "backend engineer"),
        (2, 1, 1, 99, "A", "u2", "k", "backend", "backend engineer"),
        (3, 1, 1, 98, "B", "u2", "other", "backend", "python developer"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r.item_seq for r in DD.greedy_dedup(df).collect()) == [1, 3]


def test_impact_of_each_source_equals_leaving_it_out(spark):
    """Also where sources displace each other's leads, and where a company stays in the list by another source."""
    rng = random.Random(11)
    for n in (12, 60):
        rows = [r | {"company_domain": r["company"].lower(), "source_seq": rng.randint(1, 5)} for r in _random_rows(rng, n)]
        names = list(rows[0])
        types = {"item_seq": "long", "source_seq": "long", "request_seq": "long", "icp_score": "int"}
        df = spark.createDataFrame([tuple(r[c] for c in names) for r in rows], ", ".join(f"{c} {types.get(c, 'string')}" for c in names))
        found = {r.source_seq: (r.qualified, r.listed, r.revived or 0, r.displaced or 0, r.lost_companies or 0) for r in impact.source_impact_from(df).collect()}
        by_item = {r["item_seq"]: r for r in rows}
        now = set(_sequential(rows))
        companies = lambda items: {by_item[i]["company_domain"] for i in items}
        expected = {}
        for source in {r["source_seq"] for r in rows}:
            own = {r["item_seq"] for r in rows if r["source_seq"] == source}
            then = set(_sequential([r for r in rows if r["item_seq"] not in own]))
            expected[source] = (len(own), len(own & now), len(then - now), len(now - then - own), len(companies(now) - companies(then)))
        assert found == expected
