"""Duplicate removal over qualified leads.

Two leads conflict when they share a URL key, or share a block (company key
and role family) and their title keys are equal or similar (insert/delete
ratio >= 92).  Leads are taken in priority order (capped score descending,
company ascending by code point, then arrival) and a lead is kept unless an
already *kept* lead conflicts with it.  The kept set is the lexicographically
first maximal independent set of the conflict graph.

It is computed in rounds (Blelloch, Fineman and Shun, SPAA 2012): a live lead
whose priority is the smallest among all live leads it conflicts with is
kept; the leads it conflicts with are dropped; repeat until none is live.
Every round is a few grouped minimums and semi/anti joins on narrow key
columns, with the live set checkpointed to cut lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobleads.functions import similarity as SIM
from jobleads.functions.stage import pin
from jobleads.session import cut_lineage

ARRIVAL = ("source_seq", "request_seq", "item_seq")
BLOCK = ("company_key", "role_family")
GROUP = ("company_key", "role_family", "title_key")


def priority(arrival: tuple = ARRIVAL) -> Column:
    """Comparable priority: smaller is better."""
    return F.struct(
        (-F.col("icp_score")).alias("neg_score"),
        F.col("company").alias("company"),
        *[F.col(c).alias(c) for c in arrival],
    )


def similar_title_pairs(groups: DataFrame) -> DataFrame:
    """Pairs of distinct title keys a < b in the same block with similarity >= 92.

    Two titles of n characters together may differ by 2n/25 insertions and
    deletions at most.  Cut the longer one into one part more than that.  Take the
    first part before whose end there are fewer changes than parts: it is
    unchanged, before it there is exactly one change for each part, and after it
    what is left of them.  Each change moves it by one place, so few places in the
    shorter title need a look.  Titles are joined on such parts, so a large block
    is not compared all with all."""
    g = groups.select(*GROUP).distinct().withColumn("len", F.length("title_key"))
    lengths = {"shorter": "sequence(cast(ceil(len * 23 / 27) as int), len)", "longer": "sequence(len, cast(floor(len * 27 / 23) as int))"}
    parts = "explode(sequence(0, changes)) as part"
    begin, end = "cast(part * len_b div (changes + 1) as int)", "cast((part + 1) * len_b div (changes + 1) as int)"
    with_changes = lambda df: df.withColumn("changes", F.expr("cast((len_a + len_b) * 2 div 25 as int)")).where("changes > 0")
    long = with_changes(g.select(*BLOCK, F.col("title_key").alias("title_b"), F.col("len").alias("len_b"), F.expr(f"explode({lengths['shorter']}) as len_a")))
    long = long.selectExpr(*BLOCK, "title_b", "len_a", "len_b", "changes", parts).selectExpr(
        *BLOCK, "title_b", "len_a", "len_b", "part", f"substring(title_b, {begin} + 1, {end} - {begin}) as text")
    short = with_changes(g.select(*BLOCK, F.col("title_key").alias("title_a"), F.col("len").alias("len_a"), F.expr(f"explode({lengths['longer']}) as len_b")))
    short = short.selectExpr(*BLOCK, "title_a", "len_a", "len_b", "changes", parts).selectExpr(
        "*", "explode(sequence(-part, part, 2)) as moved").where(
        f"abs(len_a - len_b - moved) <= changes - part and {begin} + moved >= 0 and {end} + moved <= len_a")
    short = short.selectExpr(*BLOCK, "title_a", "len_a", "len_b", "part", f"substring(title_a, {begin} + moved + 1, {end} - {begin}) as text")
    cand = short.join(long, [*BLOCK, "len_a", "len_b", "part", "text"]).where(
        (F.col("len_a") < F.col("len_b")) | (F.col("title_a") < F.col("title_b")))
    return _verified(cand.where("title_a <> title_b").select(*BLOCK, "title_a", "title_b").distinct(), BLOCK)


def _verified(cand: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """Candidate pairs with similarity >= 92, the smaller title first."""
    n = F.length("title_a") + F.length("title_b")
    # What both titles begin and end with is common; only what lies between is searched.
    shared = lambda a, b: F.length(F.regexp_extract(F.concat(a, F.lit("\0"), b), "^([^\0]*)[^\0]*+\0\\1", 1))
    cand = pin(pin(cand, "title_a", "title_b").withColumn("head", shared(F.col("title_a"), F.col("title_b"))), "head")
    cand = pin(cand.withColumns({f"rest_{s}": F.reverse(F.expr(f"substring(title_{s}, head + 1)")) for s in "ab"}), "rest_a", "rest_b")
    cand = pin(cand.withColumn("tail", shared(F.col("rest_a"), F.col("rest_b"))), "tail")
    cand = pin(cand.withColumns({f"rest_{s}": F.expr(f"substring(rest_{s}, tail + 1)") for s in "ab"}), "rest_a", "rest_b")
    # The Levenshtein distance is at most that by insertions and deletions; it is only worked out up to the bound.
    cand = cand.where("levenshtein(rest_a, rest_b, cast((length(title_a) + length(title_b)) * 2 div 25 as int)) >= 0")
    cand = pin(cand.withColumn("lcs", F.col("head") + F.col("tail") + SIM.lcs_length("rest_a", "rest_b")), "lcs")
    d = n - F.col("lcs") * 2
    matched = cand.where(d * 25 <= n * 2)
    lo = F.least("title_a", "title_b")
    hi = F.greatest("title_a", "title_b")
    return matched.select(
        *keep,
        lo.alias("title_a"),
        hi.alias("title_b"),
        SIM.similarity_score(F.col("lcs"), F.col("title_a"), F.col("title_b")).alias("similarity"),
    )


# Sixteen bands of three hashes: of titles just similar enough, at least nine in ten pairs share a band.
BANDS, BAND_HASHES = 16, 3


def approx_similar_pairs(titles: DataFrame) -> DataFrame:
    """Most pairs of similar titles (column ``title_key``) over all blocks: title_a < title_b and their similarity.

    Titles are compared where all MinHashes of one band of their letter pairs
    agree.  Buckets are split by length: similar titles differ little in it, so
    each title meets only those of the few lengths from its own up."""
    t = titles.select("title_key").where("title_key <> ''").distinct()
    pairs = "transform(sequence(1, greatest(length(title_key) - 1, 1)), i -> substring(title_key, i, 2))"
    smallest = ", ".join(f"array_min(transform(pairs, p -> xxhash64(p, band * {BAND_HASHES} + {k})))" for k in range(BAND_HASHES))
    keyed = t.withColumn("pairs", F.expr(pairs)).select(
        "title_key", F.length("title_key").alias("len"),
        F.expr(f"posexplode(transform(sequence(0, {BANDS - 1}), band -> xxhash64({smallest})))").alias("band", "bucket"))
    longer = keyed.select("band", "bucket", "len", F.col("title_key").alias("title_b"))
    shorter = keyed.select("band", "bucket", F.col("title_key").alias("title_a"), F.col("len").alias("len_a"),
                           F.expr("explode(sequence(len, cast(floor(len * 27 / 23) as int)))").alias("len"))
    met = shorter.join(longer, ["band", "bucket", "len"]).where((F.col("len_a") < F.col("len")) | (F.col("title_a") < F.col("title_b")))
    return _verified(met.select("title_a", "title_b").distinct(), ())


def _neighbour_edges(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Symmetric title-group edges plus a self edge per group: (block, t1, t2)."""
    fwd = pairs.select(*BLOCK, F.col("title_a").alias("t1"), F.col("title_b").alias("t2"))
    back = pairs.select(*BLOCK, F.col("title_b").alias("t1"), F.col("title_a").alias("t2"))
    self_ = groups.select(*BLOCK, F.col("title_key").alias("t1"), F.col("title_key").alias("t2")).distinct()
    return fwd.unionByName(back).unionByName(self_)


def greedy_dedup(leads: DataFrame, arrival: tuple = ARRIVAL, max_rounds: int | None = None) -> DataFrame:
    """Kept leads of ``leads`` (all input columns), by the greedy rule.

    ``leads`` needs icp_score, company, url_key, company_key, role_family,
    title_key and the arrival columns.  ``max_rounds`` only guards against a
    runaway loop: reaching it raises instead of returning a partial result."""
    prio = priority(arrival)
    nodes = leads.select(prio.alias("prio"), "url_key", *GROUP)

    # 1. Of leads sharing URL key and title group, only the best can survive.
    nodes = nodes.groupBy("url_key", *GROUP).agg(F.min("prio").alias("prio"))
    # 2. After a group's first lead with a URL key of its own, nothing in the
    #    group can be kept: that lead is either kept or dropped by a title match.
    url_counts = nodes.groupBy("url_key").agg(F.count(F.lit(1)).alias("url_n"))
    nodes = nodes.join(url_counts, "url_key")
    cut = nodes.where(F.col("url_n") == 1).groupBy(*GROUP).agg(F.min("prio").alias("cut"))
    nodes = nodes.join(cut, list(GROUP), "left").where(F.col("cut").isNull() | (F.col("prio") <= F.col("cut")))
    live = cut_lineage(nodes.select("prio", "url_key", *GROUP))

    groups = live.select(*GROUP).distinct()
    edges = cut_lineage(_neighbour_edges(similar_title_pairs(groups), groups))

    kept = []
    rounds = 0
    while not live.isEmpty():
        rounds += 1
        if max_rounds is not None and rounds > max_rounds:
            raise RuntimeError(f"greedy dedup did not finish within {max_rounds} rounds")
        min_url = live.groupBy("url_key").agg(F.min("prio").alias("min_url"))
        min_group = live.groupBy(*GROUP).agg(F.min("prio").alias("min_group"))
        min_near = (
            edges.join(min_group.withColumnRenamed("title_key", "t2"), [*BLOCK, "t2"])
            .groupBy(*BLOCK, "t1")
            .agg(F.min("min_group").alias("min_near"))
            .withColumnRenamed("t1", "title_key")
        )
        winners = (
            live.join(min_url, "url_key")
            .join(min_near, list(GROUP))
            .where((F.col("prio") == F.col("min_url")) & (F.col("prio") == F.col("min_near")))
            .select("prio", "url_key", *GROUP)
        )
        winners = cut_lineage(winners)
        kept.append(winners.select("prio"))
        dead_groups = (
            winners.select(*BLOCK, F.col("title_key").alias("t1"))
            .distinct()
            .join(edges, [*BLOCK, "t1"])
            .select(*BLOCK, F.col("t2").alias("title_key"))
            .distinct()
        )
        live = (
            live.join(winners.select("url_key").distinct(), "url_key", "left_anti")
            .join(dead_groups, list(GROUP), "left_anti")
        )
        live = cut_lineage(live)

    if not kept:
        return leads.limit(0)
    kept_ids = kept[0]
    for k in kept[1:]:
        kept_ids = kept_ids.unionByName(k)
    kept_ids = kept_ids.select(*[F.col(f"prio.{c}").alias(c) for c in arrival])
    return leads.join(kept_ids, list(arrival), "left_semi")


def best_per_url(leads: DataFrame, arrival: tuple = ARRIVAL) -> DataFrame:
    """(url_key, best lead's priority struct, dropped count) by grouped minimum."""
    return leads.groupBy("url_key").agg(
        F.min(priority(arrival)).alias("best"), (F.count(F.lit(1)) - 1).alias("dropped")
    )
