"""The corpus operators over the landed tables: functions of (spark, folder)."""

from __future__ import annotations

import os
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobleads.functions.stage import pin
from jobleads.llm import (
    alignment,
    byte_bpe,
    decontaminate,
    language_id,
    merkle,
    neighbours,
    packing,
    pseudonyms,
    quality,
    secret_scan,
    set_join,
    token_counts,
    url_filter,
)
from jobleads.sources.tables import read_table

# Only links pseudonyms within a run of these queries; a service passes its own secret.
DEMO_KEY = "corpus-demo"

URL_RULES = (
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
)


def _tokenizer(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on the driver."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a unigram vocabulary."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = token_counts.read_vocabulary(_tokenizer("piece_bpe_32k.model"))
    return token_counts.count_tokens(docs, vocabulary).select("doc_id", "n_tokens")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded and decoded, as digests of its ids and of the bytes they stand for."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(read_table(spark, folder, "documents"), ranks, decoded=True).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def good_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled documents (id, good): good ones have quality and are not toxic."""
    return read_table(spark, folder, "labels").select(
        F.col("doc_id").alias("id"), ((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) == 0)).alias("good"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that importance resampling keeps, with their weights and draws."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return quality.draw(docs, quality.fit(docs, good_documents(spark, folder)))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as training sequences of 2,048 tokens."""
    ranks = byte_bpe.read_ranks(_tokenizer("byte_bpe_50k.tiktoken"))
    return packing.pack(byte_bpe.encode(read_table(spark, folder, "documents"), ranks))


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    return pseudonyms.pseudonymise(read_table(spark, folder, "documents"), DEMO_KEY).withColumn(
        "n_chars", F.length("text"))


def scanned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts per rule, all spans, and a digest of what the rules found."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    network = secret_scan.train(docs.where("text is not null").select("text"))
    found = pin(secret_scan.scan(docs, network).select("doc_id", "findings"), "findings")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    spans = lambda array: f"array_join(transform({array}, f -> concat_ws(':', f.kind, f.start, f.end)), ',')"
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(F.expr(spans("filter(findings, f -> f.kind <> 'model')")), 256).alias("base_sha256"),
        F.expr(spans("findings")).alias("spans"),
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of documents that share at least 85 % of their four-word shingles."""
    return set_join.link_documents(read_table(spark, folder, "documents"))


def leaked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how similar the passage is."""
    return decontaminate.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page by its address."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    judged = url_filter.filter_urls(pages, policy=url_filter.UrlPolicy(rules=URL_RULES))
    return judged.select("page_id", "host", "path", "rule", "verdict", "strict_terms", "soft_terms")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's proof of membership, tried on a copy in which a third of the texts lost their capitals."""
    docs = read_table(spark, folder, "documents")
    digest = lambda text: merkle.record_digest(*map(F.col, ("doc_id", "source", "lang", "n_chars")), text)
    in_small_letters = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    leaves = docs.select(F.col("lang").alias("grp"), F.col("doc_id").alias("key"), digest(F.col("text")).alias("digest"), F.struct(
        "doc_id", F.when(altered, digest(in_small_letters)).alias("altered")).alias("row"))
    found = merkle.prove(merkle.build(leaves)).select(
        "row.doc_id", F.col("digest").alias("leaf"), "subroot", "root", merkle.siblings_digest(F.col("steps")).alias("proof_sha256"),
        merkle.fold(F.coalesce("row.altered", "digest"), F.col("steps")).alias("folded_root"))
    return found.withColumn("verified", F.col("folded_root") == F.col("root"))


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two vocabularies meet in every document, and how common their links are."""
    vocabularies = alignment.read_vocabularies(_tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    aligned = alignment.align(read_table(spark, folder, "documents"), *vocabularies)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256")
    return alignment.count_links(aligned.select(digest, *[c for c in aligned.columns if c != "groups"])).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def documents_by_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 5 == 0)
    network = language_id.train(docs.where("not held_out").select("text", "lang"))
    return language_id.identify(docs.select("doc_id", "held_out", "text"), network).select("doc_id", "held_out", "lang_pred", "score")
