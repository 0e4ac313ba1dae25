"""Benchmark passages in documents, found by SimHash windows.

A leaked item may be reworded a little or decorated, so windows of the item's
size are compared, not strings:

1. Texts become words (letters and digits, lower case).  A window can only
   match where it shares a run of five words with some item, so every run of
   every document is tested against a bit table of the items' runs, within the
   row.  Documents where one passes are stored.
2. A run that an item has says where a window of that item's size would begin.
   Each such window, cut out once, gets a 64-bit SimHash of its words.
3. Item fingerprints are indexed by eight blocks of eight bits, each block also
   under every value one bit away, and with the item's length.  Two fingerprints that differ in at most 15
   bits differ in at most one bit of some block, so none within that radius is missed.
4. Candidates are verified by the weighted overlap of their five-word runs.  A
   run counts the less, the more items share it; runs that only the window has
   count as much as the item's do on average.

An item of fewer than five words is a single run and is found where a document
has exactly these words.

Everything is made of SQL functions.  Documents are read in one pass; only
places and windows of those that share a run with an item are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobleads.functions.stage import pin
from jobleads.session import cut_lineage

RUN = 5
RADIUS = 15
BLOCKS = 8
# Words of 64 bits in the bit table: 16 bits for each run of an item within these limits.  A fuller table only lets more runs through.
TABLE_WORDS = (1 << 14, 1 << 20)


def words(text: Column) -> Column:
    """Letters and digits of ``text`` as lower-case words."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{N}]+)"), F.lit(1))


def runs(array: str, length: int = RUN) -> str:
    """SQL: a hash for each run of ``length`` words in ``array``; none if it has fewer words."""
    members = ", ".join(f"{array}[i + {k}]" if k else f"{array}[i]" for k in range(length))
    return f"if(size({array}) >= {length}, transform(sequence(0, size({array}) - {length}), i -> xxhash64({members})), array())"


def fingerprint(array: str) -> str:
    """SQL: 64-bit SimHash of the words in ``array``: each bit as most word hashes have it."""
    votes = "size(filter(h, x -> getbit(x, b) = 1)) * 2 > size(h)"
    bits = f"aggregate(sequence(0, 63), 0L, (f, b) -> f | if({votes}, shiftleft(1L, b), 0L))"
    return f"transform(array(transform({array}, w -> xxhash64(w))), h -> {bits})[0]"


def _places(run: str, size: int) -> tuple[tuple[str, str], tuple[str, str]]:
    """SQL: two places (word, bit) of a run's hash in a bit table of ``size`` words."""
    at = lambda shift: (f"cast(shiftrightunsigned({run}, {shift + 6}) & {size - 1} as int)",
                        f"cast(shiftrightunsigned({run}, {shift}) & 63 as int)")
    return at(0), at(27)


def _known(item_runs: DataFrame, run: str) -> str:
    """SQL: whether ``run`` may be one of the column ``run`` of ``item_runs``, by a bit table of bounded size."""
    size = TABLE_WORDS[0]
    while size < min(item_runs.count() // 4, TABLE_WORDS[1]):
        size *= 2
    places = [item_runs.select(F.expr(word).alias("word"), F.expr(f"shiftleft(1L, {bit})").alias("bit")) for word, bit in _places("run", size)]
    table = [0] * size
    for row in places[0].unionByName(places[1]).groupBy("word").agg(F.bit_or("bit").alias("bits")).collect():
        table[row["word"]] = row["bits"]
    return " and ".join(f"getbit(from_json('{table}', 'array<bigint>')[{word}], {bit}) = 1" for word, bit in _places(run, size))


def _short_leaks(source: DataFrame, short: DataFrame) -> DataFrame:
    """Where ``source`` (id, w) has all words of an item of ``short`` (item_id, w) in a row: id, item_id, start, similarity."""
    found = None
    for length in [r[0] for r in short.select(F.size("w")).distinct().collect()]:
        items = short.where(F.size("w") == length).select("item_id", F.expr(runs("w", length))[0].alias("run"))
        hashed = pin(source.withColumn("runs", F.expr(runs("w", length))), "runs").where("size(runs) > 0")
        places = hashed.select("id", F.expr(
            f"inline(transform(filter(sequence(0, size(runs) - 1), p -> {_known(items.select('run'), 'runs[p]')}), p -> struct(p as start, runs[p] as run)))"))
        same = places.join(items, "run").select("id", "item_id", "start", F.lit(1.0).cast("double").alias("similarity"))
        found = found.unionByName(same) if found else same
    return found


def leaks(
    docs: DataFrame,
    items: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    similarity: float = 0.8,
) -> DataFrame:
    """Documents that hold an item: id, item id, ``similarity`` and ``start_word`` of the best window.

    One row per document and item.  Null and empty texts hold nothing, and items
    without words are held by nothing.  Rows with the same
    id count as one document; rows without an id are not reported.
    """
    item = items.select(F.col(f"`{item_id_column}`").alias("item_id"), words(F.col(f"`{item_text_column}`")).alias("w"))
    item = pin(item.where("item_id is not null and size(w) > 0"), "w")
    short = item.where(f"size(w) < {RUN}")
    item = item.where(f"size(w) >= {RUN}").select(
        "item_id", F.size("w").alias("length"), F.expr(fingerprint("w")).alias("item_print"), F.expr(runs("w")).alias("runs"))
    item_runs = item.select("item_id", "length", F.posexplode("runs").alias("offset", "run"))

    source = docs.where(f"`{id_column}` is not null").select(F.col(f"`{id_column}`").alias("id"), words(F.col(f"`{text_column}`")).alias("w"))
    source = pin(source, "w")
    hashed = pin(source.withColumn("runs", F.expr(runs("w"))), "runs").where("size(runs) > 0")
    near = f"transform(filter(sequence(0, size(runs) - 1), p -> {_known(item_runs.select('run'), 'runs[p]')}), p -> struct(p as place, runs[p] as run))"
    held = cut_lineage(
        pin(hashed.withColumn("hits", F.expr(near)), "hits").where("size(hits) > 0")
        .select(F.monotonically_increasing_id().alias("row"), "id", "w", "hits"))

    sizes = item_runs.select("run", "length", "offset").distinct()
    start = F.greatest(F.col("place") - F.col("offset"), F.lit(0))
    begins = (
        held.select("row", F.expr("inline(hits)")).join(sizes, "run").groupBy("row", "length", start.alias("start")).agg(F.count(F.lit(1)))
        .groupBy("row").agg(F.collect_list(F.struct("length", "start")).alias("windows"))
    )
    windows = held.select("row", "id", "w").join(begins, "row").select("id", F.expr(
        "inline(transform(windows, x -> struct(x.length as length, x.start as start, slice(w, x.start + 1, x.length) as w)))"))
    printed = pin(
        pin(windows, "w").withColumn("print", F.expr(fingerprint("w"))).withColumn("window_runs", F.expr(runs("w"))), "print", "window_runs").drop("w")

    block = lambda value: f"transform(sequence(0, {BLOCKS - 1}), k -> struct(k as block, cast(shiftrightunsigned({value}, k * 8) & 255 as int) as bits))"
    probes = item.select("item_id", "length", "item_print", F.expr(f"inline({block('item_print')})")).select(
        "item_id", "length", "item_print", "block", F.explode(F.expr("concat(array(bits), transform(sequence(0, 7), j -> bits ^ shiftleft(1, j)))")).alias("bits"))
    keys = printed.select("id", "start", "length", "print", F.expr(f"inline({block('print')})"))
    close = F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS
    candidates = keys.join(probes, ["block", "bits", "length"]).where(close).select("id", "start", "length", "print", "item_id").distinct()

    shared_by = item_runs.groupBy("run").agg((1 / F.countDistinct("item_id")).alias("weight"))
    weighted = item_runs.select("item_id", "run").distinct().join(shared_by, "run").groupBy("item_id").agg(
        F.collect_list(F.struct("run", "weight")).alias("item_runs"))
    total = lambda array: f"aggregate({array}, 0D, (s, x) -> s + x.weight)"
    common = total("filter(item_runs, x -> array_contains(window_runs, x.run))")
    own = "size(array_except(window_runs, item_runs.run))"
    verified = (
        candidates.join(printed.select("id", "start", "length", "print", "window_runs"), ["id", "start", "length", "print"])
        .join(weighted, "item_id")
        .withColumn("similarity", F.expr(f"{common} / ({total('item_runs')} * (1 + {own} / size(item_runs)))"))
        .where(F.col("similarity") >= similarity)
        .select("id", "item_id", "start", "similarity")
    )
    exact = _short_leaks(source, short)
    verified = verified.unionByName(exact) if exact else verified
    return verified.groupBy("id", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("start"))).alias("best")
    ).select(F.col("id").alias(id_column), F.col("item_id").alias(item_id_column), "best.similarity", (-F.col("best.start")).alias("start_word"))


def decontaminate(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """``docs`` without those that hold an item; rows without an id stay."""
    found = leaks(docs, items, id_column, text_column, **options).select(id_column).distinct()
    return docs.join(found, id_column, "left_anti").select(*[docs[f"`{c}`"] for c in docs.columns])
