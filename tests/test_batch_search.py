"""Long texts searched in batches: the findings of the search by the JVM's engine."""

import random

from pyspark.sql import functions as F

from jobleads import rules as R
from jobleads.functions import batch_search as B
from jobleads.functions import evidence as E
from jobleads.plans import postings


def test_batches_give_what_single_texts_give(spark):
    """The texts are made up: rule terms beside letters, marks and spaces that engines may read differently."""
    pick = random.Random(7)
    terms = [p[2:-2].replace(r"\s*[-,(/]*\s*", " - ") for p in R.HARD_RESTRICTION_PATTERNS] + list(R.TECH_TERMS)
    fillers = ["us", "only", "remote", "é", "本", "é", "_", "Ⓐ", "‍", "–", "·", "　", " ", "\x0b", "\x1c", "hybrıd", "uſ only", "Kafka", "\n"]
    texts = [pick.choice([" ", "", ", ", "-"]).join(pick.choices(terms + fillers * 8, k=pick.randint(0, 8))) for _ in range(2000)]
    df = spark.createDataFrame([(t,) for t in [*texts, None, ""]], "t string")
    hard, t = R.HARD_RESTRICTION_PATTERNS, F.col("t")
    columns = lambda m: df.select(
        "t", m.any_pattern(t, hard), m.first_pattern_pos(t, hard), m.matched_positions(t, hard), m.matched_words(t, R.TECH_TERMS)).collect()
    for batch, single in zip(columns(B), columns(E), strict=True):
        assert tuple(batch) == tuple(single), repr(batch.t)


def test_patterns_beyond_the_common_syntax_are_searched_too(spark):
    df = spark.createDataFrame([("no us only here",), ("us only",)], "t string")
    patterns = [r"\bus (?!only)\b", r"^us\b"]
    assert [r[0] for r in df.select(B.first_pattern_pos(F.col("t"), patterns)).collect()] == [None, 2]


def test_gates_need_no_search_of_descriptions_list_by_list(spark, small_folder):
    for query in (postings.gate_outcomes, postings.quality_tier):
        plan = query(spark, small_folder)._jdf.queryExecution().optimizedPlan().toString()
        for term in ("must commute", "fully distributed", "postgresql"):
            assert term not in plan
