"""The Merkle manifest against a plain recursive model."""

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from jobleads.llm import merkle
from jobleads.llm.queries import proven_documents
from jobleads.sources.tables import read_table

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, total int"


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climb(digests, fan=8):
    """The top of a run of digests, and each one's steps: (left, right) per level."""
    level, ways, at = digests, [[] for _ in digests], list(range(len(digests)))
    while len(level) > 1:
        for way, i in zip(ways, at):
            run = i - i % fan
            way.append(("".join(level[run:i]), "".join(level[i + 1 : run + fan])))
        level, at = [sha(*level[i : i + fan]) for i in range(0, len(level), fan)], [i // fan for i in at]
    return level[0], ways


def expected(rows):
    """Rows (doc_id, leaf, subroot, root, steps) of documents (doc_id, text, lang, source, n_chars)."""
    leaf = lambda r: sha(*map(field, (r[0], r[3], r[2], r[4], r[1])))
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r[0], leaf(r)) for r in rows if r[2] == lang) for lang in langs]
    climbed = [climb([d for _, d in g]) for g in groups]
    root, onward = climb([top for top, _ in climbed])
    return sorted(
        (key, digest, top, root, way + up)
        for g, (top, ways), up in zip(groups, climbed, onward) for (key, digest), way in zip(g, ways))


def fold(leaf, steps):
    for left, right in steps:
        leaf = sha(left, leaf, right)
    return leaf


def proofs(spark, rows, settings):
    docs = spark.createDataFrame([(*r, "kept out", 1) for r in rows], SCHEMA)
    digest = merkle.record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars", "text")))
    leaves = docs.select(F.col("lang").alias("grp"), F.col("doc_id").alias("key"), digest.alias("digest"), F.struct("doc_id").alias("row"))
    found = merkle.prove(merkle.build(leaves, settings)).withColumn("folded", merkle.fold(F.col("digest"), F.col("steps"))).collect()
    assert all(r.folded == r.root for r in found)
    return sorted((r.row.doc_id, r.digest, r.subroot, r.root, [tuple(s) for s in r.steps]) for r in found)


@pytest.mark.parametrize("settings", [merkle.TreeSettings(), merkle.TreeSettings(stride=1)])
def test_proofs_equal_the_model(spark, settings):
    # One group holds most rows and needs several stored levels; others have nine, eight and one.
    sizes = {"en": 600, "de": 9, None: 8, "é": 1, "": 2}
    rows, n = [], 0
    for lang, size in sizes.items():
        for _ in range(size):
            n += 1
            rows.append((n * 7 % 1009, None if n % 11 == 0 else "Text é " * (n % 4), lang, "web" if n % 3 else None, n))
    assert proofs(spark, rows, settings) == expected(rows)


def test_repeated_rows_and_one_row(spark):
    row = (5, "A", None, None, None)
    assert proofs(spark, [row, row, (5, "B", None, None, 1)], merkle.TreeSettings()) == expected([row, row, (5, "B", None, None, 1)])
    ((key, leaf, subroot, root, steps),) = proofs(spark, [row], merkle.TreeSettings())
    assert leaf == subroot == root and steps == []


def test_no_rows(spark):
    assert proofs(spark, [], merkle.TreeSettings()) == []


def test_altered_documents_are_found_out(spark, small_folder):
    rows = [(r.doc_id, r.text, r.lang, r.source, r.n_chars) for r in read_table(spark, small_folder, "documents").collect()]
    model = {r[0]: r[1:] for r in expected(rows)}
    texts = {r[0]: r for r in rows}
    found = proven_documents(spark, small_folder).collect()
    assert len(found) == len(rows) and not all(r.verified for r in found)
    for r in found:
        leaf, subroot, root, steps = model[r.doc_id]
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == (leaf, subroot, root, sha(*(x for s in steps for x in s)))
        key, text, lang, source, n_chars = texts[r.doc_id]
        if zlib.crc32(str(key).encode()) % 3 == 0:
            text = "".join(c.lower() if c.isascii() else c for c in text)
        now = sha(*map(field, (key, source, lang, n_chars, text)))
        assert r.folded_root == fold(now, steps) and r.verified == (r.folded_root == root)
