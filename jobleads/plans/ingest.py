"""Queries over the source catalog and landed feed responses.

Every public function takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobleads.operators import identity as I
from jobleads.functions import text as T
from jobleads.operators import qualify as Q
from jobleads.operators import rank as RK
from jobleads.sources import feeds as FD
from jobleads.session import output_folder, stored
from jobleads.sources import tables as TB
from jobleads.sources import versions as V

AS_OF = Q.DEFAULT_AS_OF

# Request defaults per API type: (list column, default element, default limit).
LIST_REQUESTS = {
    "remotive_api": ("categories", "software-dev", 500),
    "jobicy_api": ("industries", "engineering", 50),
    "himalayas_api": ("queries", "engineer", 100),
}
DEFAULT_PAGES = 5


def enabled(sources: DataFrame) -> DataFrame:
    """Catalog entries that are enabled; a missing flag means enabled."""
    return sources.where(F.coalesce(F.col("enabled"), F.lit(True)))


def stats_name() -> F.Column:
    """Name under which a source is counted: name, else type, else 'unknown'."""
    return F.coalesce(F.col("name"), F.col("type"), F.lit("unknown"))


def catalog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The enabled catalog in order with defaults applied."""
    s = enabled(TB.feed_sources(spark, folder))
    s = s.select(
        "source_seq",
        "name",
        stats_name().alias("stats_name"),
        "type",
        F.coalesce(F.col("trust_score"), F.lit(0)).alias("trust_score"),
        F.coalesce(F.col("source_type_label"), F.col("type")).alias("source_type_label"),
    )
    r = RK.ordered_rank(s, [F.col("source_seq").asc()], "catalog_pos")
    return r.select(
        "source_seq", F.col("catalog_pos").cast("long").alias("catalog_pos"), "name", "stats_name", "type",
        "trust_score", "source_type_label",
    )


def manifest_from(sources: DataFrame) -> DataFrame:
    """Every request a run makes for each enabled source, numbered from 1."""
    t = F.col("type")
    params = None
    limit = None
    for typ, (col, default, lim) in LIST_REQUESTS.items():
        listed = F.when(F.size(F.col(col)) > 0, F.col(col)).otherwise(F.array(F.lit(default)))
        params = F.when(t == typ, listed) if params is None else params.when(t == typ, listed)
        lv = F.coalesce(F.col("request_limit"), F.lit(lim))
        limit = F.when(t == typ, lv) if limit is None else limit.when(t == typ, lv)
    pages = F.coalesce(F.col("max_pages"), F.lit(DEFAULT_PAGES))
    page_list = F.when(pages >= 1, F.sequence(F.lit(1), pages).cast("array<string>")).otherwise(
        F.array().cast("array<string>")
    )
    params = params.when(t == "arbeitnow_api", page_list).otherwise(F.array(F.lit("")))
    s = enabled(sources).select("source_seq", "type", params.alias("params"), limit.alias("request_limit"))
    return s.select(
        "source_seq",
        "type",
        F.posexplode("params").alias("pos", "param"),
        F.col("request_limit").cast("int").alias("request_limit"),
    ).select("source_seq", (F.col("pos") + 1).cast("int").alias("request_seq"), "type", "param", "request_limit")


def request_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return manifest_from(TB.feed_sources(spark, folder))


def payload_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Per request: the answering attempt, whether it yields items, and why not."""
    return FD.payload_scan(TB.feed_payloads(spark, folder))


def _catalog(spark: SparkSession, folder: str) -> DataFrame:
    cols = ("source_seq", "company_name", "board", "title_format", "default_company", "default_location")
    return TB.feed_sources(spark, folder).select(*cols)


def raw_postings_from(parsed: DataFrame, catalog: DataFrame, all_pages: bool = False) -> DataFrame:
    """Raw postings of every usable response, all nine formats."""
    j = FD.json_postings(parsed, catalog, all_pages)
    r = FD.rss_postings(parsed, catalog)
    return j.unionByName(r)


def _ingest_type(spark: SparkSession, folder: str, t: str) -> DataFrame:
    p = FD.parsed(TB.feed_payloads(spark, folder).where(F.col("type") == t))
    raw = raw_postings_from(p, _catalog(spark, folder))
    return raw.select(
        "source_seq",
        "request_seq",
        F.col("item_pos").cast("int").alias("item_pos"),
        *[T.clean_text(F.col(c)).alias(c) for c in ("company", "title", "location", "url")],
        "posted",
        T.clean_text(F.col("description")).alias("description"),
        T.clean_text(F.col("job_type")).alias("job_type"),
        "ats_job_id",
    )


def ingest_remotive(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_type(spark, folder, "remotive_api")


def ingest_jobicy(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_type(spark, folder, "jobicy_api")


def ingest_remoteok(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_type(spark, folder, "remoteok_api")


def ingest_arbeitnow(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_type(spark, folder, "arbeitnow_api")


def ingest_himalayas(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_type(spark, folder, "himalayas_api")


def ingest_rss(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_type(spark, folder, "rss")


def ingest_greenhouse(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_type(spark, folder, "greenhouse")


def ingest_lever(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_type(spark, folder, "lever")


def ingest_ashby(spark: SparkSession, folder: str) -> DataFrame:
    return _ingest_type(spark, folder, "ashby")


def ingest_from(payloads: DataFrame, sources: DataFrame, request: tuple[str, ...] = FD.REQUEST, once: bool = False) -> DataFrame:
    """Canonical postings of the enabled sources' responses; of each ``request`` the highest attempt counts.

    With ``once``, parsed responses are stored first (see `parsed_once`): else every
    format, and the search for empty pages, shuffles and parses the bodies anew."""
    if once:
        p = parsed_once(payloads, sources, request)
        # Stored by themselves, empty responses have a known size: while they are few, Spark need not shuffle all others to join them.
        empty = stored(p.where("items = 0").select(*FD.REQUEST, "run_date", "type", "usable", "items"))
        return postings_from(FD.before_empty_page(p, empty), sources, all_pages=True)
    return postings_from(FD.parsed(payloads.join(enabled(sources).select("source_seq"), "source_seq", "left_semi"), request), sources)


def postings_from(p: DataFrame, sources: DataFrame, all_pages: bool = False) -> DataFrame:
    """Canonical postings of parsed responses of enabled sources; for ``all_pages`` see `feeds.json_postings`."""
    on = enabled(sources)
    cat = on.select("source_seq", "company_name", "board", "title_format", "default_company", "default_location")
    raw = raw_postings_from(p, cat, all_pages)
    return FD.canonical(raw, TB.catalog_facts(on))


def parsed_once(payloads: DataFrame, sources: DataFrame, request: tuple[str, ...] = FD.REQUEST) -> DataFrame:
    """Parsed responses of the enabled sources, stored, so that postings, failures and counts come from one parse.

    Bodies are kept only where they are of no use, to be looked at."""
    p = FD.parsed(payloads.join(enabled(sources).select("source_seq"), "source_seq", "left_semi"), request)
    return stored(p.withColumn("body", F.when(~F.col("usable"), F.col("body"))).drop("doc", "xml"))


QUARANTINE_COLUMNS = ("source_seq", "request_seq", "run_date", "attempt", "status", "reason", "body")


def write_ingest(payloads: DataFrame, sources: DataFrame, folder: str) -> tuple[str, str]:
    """Write canonical postings and quarantined responses, each by run date, as a new version under ``folder``.

    Returns both paths.  The version becomes the current one of every run date
    in ``payloads`` and of no other, see `current_postings`: a rerun of one date
    leaves no duplicates, and no postings if the date now yields none."""
    p, version = parsed_once(payloads, sources), V.new_version()
    bad = p.where(~F.col("usable")).select(*QUARANTINE_COLUMNS)
    postings = postings_from(p, sources).select(*FD.CANONICAL_COLUMNS)
    paths = V.write_part_tables(folder, version, {"postings": postings, "quarantine": bad}, "run_date")
    V.commit(payloads.sparkSession, folder, version, payloads.select("run_date"))
    return paths["postings"], paths["quarantine"]


POSTING_SCHEMA = (
    "source_seq long, request_seq long, item_pos int, run_date date, source string, source_type string, trust_score int, "
    "company string, title string, location string, url string, posted timestamp, posted_day date, description string, "
    "job_type string, ats_job_id string"
)


def current_postings(spark: SparkSession, folder: str) -> DataFrame:
    """The postings that the latest run of each date wrote under ``folder``."""
    return V.read_current(spark, folder, "postings", POSTING_SCHEMA, "run_date")


def payload_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every response of the enabled catalog and return the postings written."""
    out = f"{output_folder(spark)}/ingest"
    kept, _ = write_ingest(TB.feed_payloads(spark, folder), TB.feed_sources(spark, folder), out)
    return spark.read.schema(POSTING_SCHEMA).parquet(kept).select(*FD.CANONICAL_COLUMNS)


def _location_value(t: str, j: F.Column):
    def f(path):
        return FD.vfield(j, path)

    return {
        "remotive_api": f("$.candidate_required_location"),
        "jobicy_api": f("$.jobGeo"),
        "remoteok_api": f("$.location"),
        "arbeitnow_api": f("$.location"),
        "himalayas_api": FD.vfirst(f("$.locationRestrictions"), f("$.location")),
        "greenhouse": f("$.location"),
        "lever": FD.vfirst(f("$.categories.location"), f("$.categories.allLocations")),
        "ashby": FD.vfirst(f("$.locationName"), f("$.location")),
    }[t]


def _date_value(t: str, j: F.Column):
    path = {
        "remotive_api": "$.publication_date", "jobicy_api": "$.pubDate", "remoteok_api": "$.epoch",
        "arbeitnow_api": "$.created_at", "himalayas_api": "$.createdAt", "greenhouse": "$.updated_at",
        "lever": "$.createdAt", "ashby": "$.publishedAt",
    }[t]
    return FD.vfield(j, path)


def _routed(t: F.Column, by_type) -> F.Column:
    expr = None
    for typ in FD.JSON_TYPES:
        v = by_type(typ)
        expr = F.when(t == typ, v) if expr is None else expr.when(t == typ, v)
    return expr


def flatten_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Location value of every object item of every usable JSON response, flattened to text."""
    p = FD.parsed(TB.feed_payloads(spark, folder))
    items = FD._json_items(p).where("is_object")
    v = _routed(F.col("type"), lambda typ: _location_value(typ, F.col("item")))
    step = items.select("source_seq", "request_seq", F.col("item_pos").cast("int").alias("item_pos"), v.alias("v"))
    kind = FD.vkind(F.col("v"))
    return step.select(
        "source_seq",
        "request_seq",
        "item_pos",
        F.coalesce(F.when(~FD.vempty(F.col("v")), FD.vtext(F.col("v"))), F.lit("")).alias("location_text"),
        F.when(FD.vempty(F.col("v")), F.lit("none")).otherwise(F.lower(kind)).alias("kind"),
    )


def parse_posted(spark: SparkSession, folder: str) -> DataFrame:
    """Raw date value of every item of every usable response, parsed to an instant and local day."""
    p = FD.parsed(TB.feed_payloads(spark, folder))
    items = FD._json_items(p)
    v = _routed(F.col("type"), lambda typ: _date_value(typ, F.col("item")))
    j = items.select("source_seq", "request_seq", F.col("item_pos").cast("int").alias("item_pos"), v.alias("v"))
    instant, day = FD.vposted(F.col("v"))
    json_rows = j.select(
        "source_seq", "request_seq", "item_pos",
        F.coalesce(F.to_json(F.col("v")), F.lit("")).alias("raw"),
        instant.alias("posted"),
        day.alias("posted_day"),
    )
    rss = p.where(F.col("usable") & (F.col("type") == "rss")).select(
        "source_seq", "request_seq", F.posexplode("rss_items").alias("item_pos", "it")
    )
    text = F.coalesce(F.when(F.coalesce(F.col("it.pubDate"), F.lit("")) != "", F.col("it.pubDate")), F.col("it.date"))
    r_instant, r_day = FD.text_posted(text)
    step = rss.select(
        "source_seq", "request_seq", F.col("item_pos").cast("int").alias("item_pos"),
        F.to_json(F.array(text)).alias("__list"),
        r_instant.alias("posted"),
        r_day.alias("posted_day"),
    )
    # A JSON string is the one-element list's text without its brackets.
    raw = F.when(F.col("__list") == "[null]", F.lit("")).otherwise(F.expr("substring(__list, 2, length(__list) - 2)"))
    rss_rows = step.select("source_seq", "request_seq", "item_pos", raw.alias("raw"), "posted", "posted_day")
    return json_rows.unionByName(rss_rows)


def missing_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests of the manifest beyond those landed, per run date and source with any landing."""
    sources = TB.feed_sources(spark, folder)
    on = enabled(sources).select("source_seq")
    landed = (
        TB.feed_payloads(spark, folder)
        .join(on, "source_seq", "left_semi")
        .groupBy("run_date", "source_seq")
        .agg(F.countDistinct("request_seq").alias("landed"))
    )
    man = manifest_from(sources)
    j = landed.join(man, "source_seq").where(F.col("request_seq") > F.col("landed"))
    return j.select("run_date", "source_seq", F.col("request_seq").cast("int").alias("position"), "param")


def payload_health(spark: SparkSession, folder: str) -> DataFrame:
    """Response outcomes per feed type, run date and reason."""
    p = FD.parsed(TB.feed_payloads(spark, folder))
    return p.groupBy(F.coalesce(F.col("type"), F.lit("unknown")).alias("type"), "run_date", "reason").agg(
        F.count(F.lit(1)).alias("responses"),
        F.sum(F.when(F.col("usable"), F.col("items")).otherwise(F.lit(0))).cast("long").alias("items"),
        F.count_if(F.col("attempt") > 1).alias("retried"),
    )


def qualified_counts(postings: DataFrame, sources: DataFrame, suffixes: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per source_seq, how many canonical postings pass all gates (before dedup).

    Postings get their source's company facts by source, never by name."""
    meta = I.merged_meta_struct(sources)
    with_meta = postings.join(meta, "source_seq", "left")
    passing = Q.featurize_passing(with_meta, as_of)
    return passing.groupBy("source_seq").agg(F.count(F.lit(1)).alias("qualified"))


def stats_from(sources: DataFrame, payloads: DataFrame, suffixes: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Per stats name: attempts, successes, skips, errors, raw and qualified postings, last failure."""
    p = parsed_once(payloads, sources)
    return stats_of(p, sources, qualified_counts(postings_from(p, sources), enabled(sources), suffixes, as_of))


def stats_of(p: DataFrame, sources: DataFrame, qual: DataFrame) -> DataFrame:
    """Statistics of parsed responses ``p``; ``qual`` has the number ``qualified`` of each source_seq."""
    on = enabled(sources)
    items = FD._json_items(p)
    bad = items.where(~F.col("is_object")).groupBy("source_seq").agg(F.count(F.lit(1)).alias("bad_items"))
    raw = postings_from(p, sources).groupBy("source_seq").agg(F.count(F.lit(1)).alias("raw"))
    per_entry = (
        on.select("source_seq", stats_name().alias("name"), "type")
        .join(raw, "source_seq", "left")
        .join(bad, "source_seq", "left")
        .join(qual, "source_seq", "left")
        .select(
            "source_seq",
            "name",
            F.coalesce("raw", F.lit(0)).alias("raw"),
            F.coalesce("bad_items", F.lit(0)).alias("bad_items"),
            F.coalesce("qualified", F.lit(0)).alias("qualified"),
            (F.col("type").isNull() | ~F.col("type").isin(*FD.FORMATS)).alias("unsupported"),
        )
    )
    failure = (
        F.when(F.col("unsupported"), F.lit("unsupported_type"))
        .when(F.col("bad_items") > 0, F.lit("malformed_item"))
        .when(F.col("raw") == 0, F.lit("no_jobs_or_blocked"))
    )
    per_entry = per_entry.select("*", failure.alias("failure"))
    return per_entry.groupBy("name").agg(
        F.count(F.lit(1)).alias("attempted"),
        F.count_if(F.col("raw") > 0).alias("ok"),
        F.count_if(F.col("unsupported") | (F.col("raw") == 0)).alias("skipped"),
        F.count_if(F.col("bad_items") > 0).alias("errored"),
        F.sum("raw").cast("long").alias("raw_postings"),
        F.sum("qualified").cast("long").alias("qualified"),
        F.coalesce(F.max_by(F.col("failure"), F.when(F.col("failure").isNotNull(), F.col("source_seq"))), F.lit("")).alias(
            "last_failure"
        ),
    )


def source_stats(spark: SparkSession, folder: str, as_of: str = AS_OF) -> DataFrame:
    return stats_from(
        TB.feed_sources(spark, folder), TB.feed_payloads(spark, folder), TB.domain_suffixes(spark, folder), as_of
    )
