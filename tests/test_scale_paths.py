"""Jobs at larger or repeated inputs: part files, restarts, reruns, large blocks and single scans."""

import random
import re

from pyspark.sql import functions as F

from jobleads.operators.components import connected_components
from jobleads.operators.dedup import approx_similar_pairs, similar_title_pairs
from jobleads.plans import ingest, leads
from jobleads.sources import feeds
from jobleads.sources import tables as TB
from jobleads.streaming import qualify


def test_stream_equals_batch_over_part_files_and_after_a_restart(spark, small_folder, tmp_path):
    folder = tmp_path / "landed"
    TB.domain_suffixes(spark, small_folder).write.parquet(str(folder / "domain_suffixes.parquet"))
    postings, table = TB.read_table(spark, small_folder, "job_postings"), str(folder / "job_postings.parquet")
    want = {r.item_seq for r in leads.qualified_leads(spark, small_folder).select("item_seq").collect()}
    spark.conf.set("jobleads.stream.dir", str(tmp_path / "stream"))
    try:
        postings.where("item_seq % 2 = 0").repartition(2).write.parquet(table)
        first = [r.item_seq for r in qualify.qualified_leads_stream(spark, str(folder)).collect()]
        assert sorted(first) == sorted(i for i in want if i % 2 == 0)
        postings.where("item_seq % 2 = 1 or item_seq % 4 = 0").write.mode("append").parquet(table)  # with replays
        both = [r.item_seq for r in qualify.qualified_leads_stream(spark, str(folder)).collect()]
        assert sorted(both) == sorted(want)
    finally:
        spark.conf.unset("jobleads.stream.dir")
    one_file = {r.item_seq for r in qualify.qualified_leads_stream(spark, small_folder).collect()}
    assert one_file == want


def test_qualified_leads_read_the_postings_once(spark, small_folder):
    plan = leads.qualified_leads(spark, small_folder)._jdf.queryExecution().optimizedPlan().toString()
    assert len(re.findall(r"Relation \[source_seq[^\n]*landed_at", plan)) == 1


def test_ingest_writes_postings_and_quarantine_by_run_date(spark, small_folder, tmp_path):
    payloads, sources = TB.feed_payloads(spark, small_folder), TB.feed_sources(spark, small_folder)
    kept, aside = ingest.write_ingest(payloads, sources, str(tmp_path))
    again, _ = ingest.write_ingest(payloads.where("run_date > '2024-01-15'"), sources, str(tmp_path))
    assert again > kept and spark.read.parquet(again).agg(F.min("run_date")).first()[0].day > 15
    key = ["source_seq", "request_seq"]
    good, bad = spark.read.parquet(kept), spark.read.parquet(aside)
    assert good.count() == good.select(*key, "item_pos").distinct().count() == ingest.payload_ingest(spark, small_folder).count()
    assert bad.where("reason = 'ok' or reason is null").isEmpty() and not bad.isEmpty()
    assert good.join(bad, key, "left_semi").isEmpty()


def test_rerun_of_one_date_replaces_that_date_only(spark, data_root, tmp_path):
    folder, out = f"{data_root}/sf0.01", str(tmp_path)
    payloads, sources = TB.feed_payloads(spark, folder), TB.feed_sources(spark, folder)
    rows = lambda df: sorted(tuple(r) for r in df.select("run_date", "source_seq", "request_seq", "item_pos", "title").collect())
    ingest.write_ingest(payloads, sources, out)
    whole = rows(ingest.current_postings(spark, out))
    assert whole == rows(ingest.ingest_from(payloads, sources))
    busiest = max({r[0] for r in whole}, key=[r[0] for r in whole].count)
    day = payloads.where(F.col("run_date") == F.lit(busiest))
    # The date is run again: first with half its responses, then when all of them failed, then as it was.
    for changed in (day.where("request_seq % 2 = 0"), day.withColumn("status", F.lit(500)), day):
        ingest.write_ingest(changed, sources, out)
        assert rows(ingest.current_postings(spark, out)) == sorted(
            [r for r in whole if r[0] != busiest] + rows(ingest.ingest_from(changed, sources)))
    assert rows(ingest.current_postings(spark, out)) == whole


def test_responses_are_parsed_once(spark, small_folder):
    """Statistics and postings read stored results; only what stores them parses."""
    payloads, sources = TB.feed_payloads(spark, small_folder), TB.feed_sources(spark, small_folder)
    parses = lambda df: len(re.findall("parse_json|from_xml|xmltostructs", df._jdf.queryExecution().optimizedPlan().toString().lower()))
    assert parses(ingest.ingest_from(payloads, sources)) > 0
    assert parses(ingest.stats_from(sources, payloads, TB.domain_suffixes(spark, small_folder))) == 0


def test_broken_rss_is_malformed(spark, small_folder):
    # Responses made up for the test.
    item = "<item><title>Acme: Engineer</title><link>https://a.example/1</link></item>"
    bodies = {f'<rss version="2.0"><channel>{item}</channel></rss>': "ok", f"<rss><channel>{item}</chan": "malformed",
              "<html><body>oops</body></html>": "malformed", "oops": "malformed", "": "malformed", None: "malformed"}
    like = TB.read_table(spark, small_folder, "feed_payloads").limit(1).drop("body", "request_seq", "type", "status")
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "request_seq long, body string")
    got = {r.request_seq: r.reason for r in feeds.payload_scan(like.crossJoin(rows).selectExpr("*", "'rss' as type", "200 as status")).collect()}
    assert got == dict(enumerate(bodies.values()))


def ratio(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        last = row[:]
        for j, y in enumerate(b, 1):
            row[j] = last[j - 1] + 1 if x == y else max(last[j], row[j - 1])
    return 200 * row[-1] / (len(a) + len(b))


def test_similar_titles_equal_brute_force(spark):
    rng = random.Random(3)
    titles = {"".join(rng.choice("ab c") for _ in range(rng.randrange(1, 40))) for _ in range(60)}
    for t in list(titles):
        for _ in range(3):
            i = rng.randrange(len(t))
            t = t[:i] + rng.choice(["", "x", "ab"]) + t[i + rng.randrange(2):]
            titles.add(t)
    rows = [(k, "f", t) for t in titles for k in ("one", "two")]
    df = spark.createDataFrame(rows, "company_key string, role_family string, title_key string")
    got = {(r.title_a, r.title_b) for r in similar_title_pairs(df).where("company_key = 'one'").collect()}
    assert got == {(a, b) for a in titles for b in titles if a < b and ratio(a, b) >= 92}


def test_long_titles_that_differ_in_length_only(spark):
    """Titles of one letter share all their letter pairs."""
    titles = spark.range(300, 600).selectExpr("repeat('x', cast(id as int)) as title_key")
    found = {(len(r.title_a), len(r.title_b)) for r in approx_similar_pairs(titles).collect()}
    assert found == {(a, b) for a in range(300, 600) for b in range(a + 1, 600) if 25 * (b - a) <= 2 * (a + b)}


def test_approximate_pairs_find_nine_in_ten(spark):
    """Variants of made-up titles with one to three letters changed, over many companies."""
    rng = random.Random(5)
    words = "backend platform data senior engineer developer cloud python react reliability security mobile analytics infrastructure".split()
    titles = set()
    for _ in range(400):
        title = " ".join(rng.sample(words, rng.randrange(2, 6)))
        titles.add(title)
        for _ in range(rng.randrange(1, 4)):
            at = rng.randrange(len(title))
            title = title[:at] + rng.choice(["", "x", "s "]) + title[at + rng.randrange(2) :]
            titles.add(title)
    df = spark.createDataFrame([("one", "f", t) for t in titles], "company_key string, role_family string, title_key string")
    exact = {(r.title_a, r.title_b, r.similarity) for r in similar_title_pairs(df).collect()}
    found = [(r.title_a, r.title_b, r.similarity) for r in approx_similar_pairs(df.unionByName(df)).collect()]
    assert len(found) == len(set(found)) and set(found) <= exact and len(exact) > 300
    assert len(found) >= 0.9 * len(exact)


def test_large_block_of_titles_is_not_compared_all_with_all(spark):
    titles = spark.range(20_000).selectExpr("'board.example' as company_key", "'f' as role_family", "left(sha2(cast(id as string), 256), 30) as title_key")
    assert similar_title_pairs(titles).count() == 0


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 2_000).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    apart = spark.createDataFrame([(5_000, 5_001), (5_001, 5_000), (7_000, 7_000)], "src long, dst long")
    got = {r.node: r.component for r in connected_components(chain.unionByName(apart)).collect()}
    assert got == {i: 1 for i in range(2, 2_001)} | {5_001: 5_000}
