"""From landed documents to encoded training text, in five stages.

Each stage is a function of (spark, docs, folder): it works on all documents
that the stage before kept and returns those it keeps, with the columns of
``documents``.  The last stage adds the token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobleads.llm import byte_bpe, decontaminate, quality, secret_scan, set_join
from jobleads.llm.queries import good_documents
from jobleads.session import cut_lineage
from jobleads.sources.tables import read_table

# Near copies: five-word shingles, similarity of 0.8 or more.
NEAR_COPIES = set_join.JoinSettings(words=5, percent=80)


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that importance resampling draws; the others go."""
    return quality.resample(docs, good_documents(spark, folder))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of exact and near copies."""
    return set_join.keep_one(docs, settings=NEAR_COPIES)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontaminate.decontaminate(docs, read_table(spark, folder, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    network = secret_scan.train(docs.where("text is not null").select("text"))
    masked = secret_scan.redact(secret_scan.scan(docs, network))
    return masked.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, checked by decoding them."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks, decoded=True).select("doc_id", "n_tokens", "ids", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_one_of_each),
    ("benchmark leaks", drop_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table, each on the stored result of the one before."""
    docs = read_table(spark, folder, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs if i == 0 else cut_lineage(docs), folder)
    return docs
