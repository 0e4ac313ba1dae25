"""Searching texts for rule lists: the same findings as one search per pattern, in few scans of the text."""

import random
import re

from pyspark.sql import functions as F

from jobleads import rules as R
from jobleads.functions import evidence as E
from jobleads.operators import classify as C
from jobleads.operators import qualify as Q


def _texts():
    """Made-up texts of rule terms and fillers, so that patterns begin, end and lie within one another."""
    pick = random.Random(5)
    terms = [p[2:-2].replace(r"\s*[-,(/]*\s*", " - ") for p in R.HARD_RESTRICTION_PATTERNS] + list(R.TECH_TERMS)
    fillers = ["the", "us", "in", "only", "remote", "usable", "é", "javas", "c++", "c++x"]
    mixed = [pick.choice([" ", " ", ", ", "-", ""]).join(pick.choices(terms + fillers * 6, k=pick.randint(0, 7))) for _ in range(400)]
    return mixed + ["", "node.js", "must be located in the us", "remote us only", "remote (us", "REST API and Node"]


def test_lists_are_found_as_by_single_searches(spark):
    texts = _texts()
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    hard, words = R.HARD_RESTRICTION_PATTERNS, [*R.TECH_TERMS, "c++"]
    rows = df.select(
        "t",
        E.first_pattern_pos(F.col("t"), hard).alias("first"),
        E.matched_positions(F.col("t"), hard).alias("every"),
        E.matched_words(F.col("t"), words).alias("words"),
    ).collect()
    assert len(rows) == len(texts)
    for r in rows:
        every = [i for i, p in enumerate(hard, 1) if re.search(p, r.t, re.I)]
        assert r.every == every, r.t
        assert r.first == (every[0] if every else None), r.t
        assert r.words == [w for w in words if re.search(E.literal_word(w), r.t, re.I)], r.t


def _plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_text_is_scanned_once_for_a_whole_list(spark):
    df = spark.createDataFrame([("python and go",)], "t string").repartition(1)
    for found in (E.matched_words(F.col("t"), R.TECH_TERMS), E.first_pattern_pos(F.col("t"), R.HARD_RESTRICTION_PATTERNS)):
        plan = _plan(df.select(found))
        assert len(re.findall(r"\bt#\d+ RLIKE|regexp_extract_all\(t#", plan)) == 1


def test_remote_evidence_is_left_out_where_only_the_class_is_needed(spark, small_folder):
    postings = spark.read.parquet(f"{small_folder}/job_postings.parquet")
    remote = C.with_remote(Q.description_fields(Q.short_fields(postings)))
    assert "__weak_pos" in _plan(remote.select("weak_evidence"))
    assert "__weak_pos" not in _plan(remote.select("remote_class"))
