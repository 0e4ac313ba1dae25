"""Ingesting feed responses continuously as they land.

Each micro-batch parses its responses and writes their postings together with a
line for every response: its attempt, verdict and item count.  The newest state
is worked out from these lines: of each request the highest attempt counts,
whenever it arrived, and brings its own postings in place of those given out
before.  An empty arbeitnow page ends its feed only as long as it is the answer,
so pages after it are kept and left out on reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobleads.plans import ingest as IG
from jobleads.sources import feeds as FD
from jobleads.sources import tables as TB
from jobleads.sources import versions as V
from jobleads.streaming.landed import landed_stream, run_batches, stream_folder

RESPONSES = "source_seq long, request_seq long, run_date date, attempt int, type string, status int, usable boolean, items int, reason string, body string"


def ingest_landed(spark: SparkSession, folder: str, target: str, files_per_batch: int = 100) -> None:
    """Ingest the responses that landed since the last call into the tables under ``target``."""
    sources = TB.feed_sources(spark, folder)

    def results(batch: DataFrame, number: int) -> dict[str, DataFrame]:
        p = IG.parsed_once(batch, sources)
        names = [field.split()[0] for field in RESPONSES.split(", ")]
        return {"postings": IG.postings_from(p, sources, all_pages=True), "responses": p.select(*names)}

    run_batches(landed_stream(spark, folder, "feed_payloads", files_per_batch), target, results)


def answers(spark: SparkSession, target: str) -> DataFrame:
    """The response that counts for each request so far, and the ``batch`` that brought it."""
    landed = V.read_current(spark, target, "responses", f"{RESPONSES}, batch int", "batch")
    others = [c for c in landed.columns if c not in FD.REQUEST]
    # Copies of an attempt are alike; the first one to arrive stands for all.
    best = landed.groupBy(*FD.REQUEST).agg(F.max_by(F.struct(*others), F.struct("attempt", -F.col("batch"))).alias("r"))
    return best.select(*FD.REQUEST, "r.*")


def ingested_postings(spark: SparkSession, target: str) -> DataFrame:
    """Canonical postings of all responses that count so far."""
    postings = V.read_current(spark, target, "postings", f"{IG.POSTING_SCHEMA}, batch int", "batch")
    counted = answers(spark, target)
    rows = postings.join(counted.select(*FD.REQUEST, "batch", "type"), [*FD.REQUEST, "batch"])
    return FD.before_empty_page(rows, counted).select(*FD.CANONICAL_COLUMNS)


def quarantined_responses(spark: SparkSession, target: str) -> DataFrame:
    """Responses set aside so far that no later attempt has replaced, with the reason."""
    return answers(spark, target).where(~F.col("usable")).select(*IG.QUARANTINE_COLUMNS)


def payload_ingest_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Run the stream over everything landed so far and return the postings it maintains."""
    target = stream_folder(spark, "ingest")
    ingest_landed(spark, folder, target)
    return ingested_postings(spark, target)
