"""Landed feed responses into canonical posting rows.

One row of ``feed_payloads`` is one HTTP attempt.  Per request the highest
attempt is the response (replayed copies collapse).  A response yields
postings only when its status is 200 and its body parses in the envelope of
its type: JSON bodies are parsed once into Spark's VARIANT type, RSS bodies
with ``from_xml``.  Items are exploded with their position, and every adapter
is a projection over the exploded items; all nine run as one narrow stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobleads.functions import dates as D
from jobleads.functions import text as T

JSON_TYPES = (
    "remotive_api", "jobicy_api", "remoteok_api", "arbeitnow_api", "himalayas_api",
    "greenhouse", "lever", "ashby",
)
FORMATS = JSON_TYPES + ("rss",)

# Path of the item list in each JSON envelope ('$' is the root array).
ITEM_PATHS = {
    "remotive_api": "$.jobs",
    "jobicy_api": "$.jobs",
    "himalayas_api": "$.jobs",
    "greenhouse": "$.jobs",
    "arbeitnow_api": "$.data",
    "ashby": "$.jobPostings",
    "remoteok_api": "$",
    "lever": "$",
}

# The column for corrupt records only works in last place.
RSS_SCHEMA = (
    "channel struct<item: array<struct<title: string, link: string, description: string, "
    "pubDate: string, date: string>>>, _malformed string"
)

CANONICAL_COLUMNS = (
    "source_seq", "request_seq", "item_pos", "run_date", "source", "source_type", "trust_score",
    "company", "title", "location", "url", "posted", "posted_day", "description", "job_type", "ats_job_id",
)


# --- responses ---------------------------------------------------------------------


REQUEST = ("source_seq", "request_seq")


def responses(payloads: DataFrame, request: tuple[str, ...] = REQUEST) -> DataFrame:
    """One row per ``request``: the highest attempt.  Copies of an
    attempt are identical, so any of them stands for all."""
    # Only bodies that may hold postings are worth a shuffle.
    payloads = payloads.withColumn("body", F.when(F.col("status") == 200, F.col("body")))
    cols = [c for c in payloads.columns if c not in request]
    best = payloads.groupBy(*request).agg(
        F.max_by(F.struct(*cols), F.col("attempt")).alias("r")
    )
    return best.select(*request, "r.*")


def _item_array(v: Column, type_col: Column) -> Column:
    """The item list of a parsed JSON body, by type; null when the root has the wrong shape."""
    expr = None
    for t, path in ITEM_PATHS.items():
        arr = F.try_variant_get(v, path, "array<variant>")
        expr = F.when(type_col == t, arr) if expr is None else expr.when(type_col == t, arr)
    return expr


def parsed(payloads: DataFrame, request: tuple[str, ...] = REQUEST) -> DataFrame:
    """Responses with their parsed body, validity, reason and item list.

    Adds ``usable``, ``items`` (item count; RemoteOK without its first element;
    null when not usable), ``reason`` and ``item_list`` (array of VARIANT items
    for JSON types, of structs for RSS in ``rss_items``)."""
    r = responses(payloads, request)
    t = F.col("type")
    ok200 = F.col("status") == 200
    body_json = F.when(ok200 & t.isin(*JSON_TYPES), F.try_parse_json(F.col("body")))
    is_rss = F.col("body").rlike(r"(?i)<rss[\s>]")
    corrupt = {"columnNameOfCorruptRecord": "_malformed"}
    body_xml = F.when(ok200 & (t == "rss") & is_rss, F.from_xml(F.col("body"), RSS_SCHEMA, corrupt))
    step = r.select("*", body_json.alias("doc"), body_xml.alias("xml"))
    root_kind = F.schema_of_variant(F.col("doc"))
    json_ok = F.col("doc").isNotNull() & (root_kind.startswith("OBJECT") | root_kind.startswith("ARRAY"))
    xml_ok = F.col("xml").isNotNull() & F.col("xml._malformed").isNull()
    parses = F.when(t == "rss", xml_ok).otherwise(json_ok)
    reason = (
        F.when(t.isNull() | ~t.isin(*FORMATS), F.lit("unsupported_type"))
        .when(F.col("status").isNull(), F.lit("no_response"))
        .when(~ok200, F.concat(F.lit("http_"), F.col("status").cast("string")))
        .when(~F.coalesce(parses, F.lit(False)), F.lit("malformed"))
        .otherwise(F.lit("ok"))
    )
    step = step.select("*", reason.alias("reason"))
    usable = F.col("reason") == "ok"
    item_list = F.when(usable & (t != "rss"), _item_array(F.col("doc"), t))
    rss_items = F.when(usable & (t == "rss"), F.col("xml.channel.item"))
    step = step.select("*", usable.alias("usable"), item_list.alias("item_list"), rss_items.alias("rss_items"))
    n = F.when(t == "rss", F.coalesce(F.size("rss_items"), F.lit(0))).otherwise(F.coalesce(F.size("item_list"), F.lit(0)))
    n = F.when(t == "remoteok_api", F.greatest(n - 1, F.lit(0))).otherwise(n)
    return step.select("*", F.when(F.col("usable"), n).cast("int").alias("items"))


def payload_scan(payloads: DataFrame) -> DataFrame:
    """Validation verdict per request."""
    p = parsed(payloads)
    return p.select("source_seq", "request_seq", "run_date", "attempt", "status", "usable", "items", "reason")


# --- variant field helpers ---------------------------------------------------------------


def vfield(item: Column, path: str) -> Column:
    """A member of a JSON item as VARIANT; null when missing."""
    return F.try_variant_get(item, path, "variant")


def vkind(v: Column) -> Column:
    """JSON kind of a VARIANT: STRING, ARRAY, OBJECT, NULL, BOOLEAN or NUMBER; null when missing."""
    k = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(k == "STRING", F.lit("STRING"))
        .when(k.startswith("ARRAY"), F.lit("ARRAY"))
        .when(k.startswith("OBJECT"), F.lit("OBJECT"))
        .when(k == "VOID", F.lit("NULL"))
        .when(k == "BOOLEAN", F.lit("BOOLEAN"))
        .otherwise(F.lit("NUMBER"))
    )


def vtext(v: Column) -> Column:
    """A VARIANT flattened to text: strings as is, lists joined by ', ',
    objects by their ``name`` member, numbers as their decimal text; null for
    JSON null or a missing member."""
    k = vkind(v)
    return (
        F.when(k == "STRING", F.try_variant_get(v, "$", "string"))
        .when(k == "ARRAY", F.array_join(F.try_variant_get(v, "$", "array<string>"), ", "))
        .when(k == "OBJECT", F.try_variant_get(v, "$.name", "string"))
        .when(k.isin("NUMBER", "BOOLEAN"), F.try_variant_get(v, "$", "string"))
    )


def vempty(v: Column) -> Column:
    """True for values a fallback skips: missing, null, '', [], {}, 0 and false."""
    k = vkind(v)
    return (
        F.when(k.isNull() | (k == "NULL"), F.lit(True))
        .when(k == "STRING", F.try_variant_get(v, "$", "string") == "")
        .when(k == "ARRAY", F.coalesce(F.size(F.try_variant_get(v, "$", "array<variant>")), F.lit(0)) == 0)
        .when(k == "OBJECT", F.schema_of_variant(v) == "OBJECT<>")
        .when(k == "BOOLEAN", ~F.try_variant_get(v, "$", "boolean"))
        .otherwise(F.coalesce(F.try_variant_get(v, "$", "double"), F.lit(0.0)) == 0.0)
    )


def vfirst(*values: Column) -> Column:
    """The first value that is not empty (see ``vempty``); null when all are."""
    return F.coalesce(*[F.when(~vempty(v), v) for v in values])


def vid(v: Column) -> Column:
    """An id as text; null, '', 0 and false give ''."""
    return F.when(vempty(v), F.lit("")).otherwise(F.coalesce(vtext(v), F.lit("")))


def vposted(v: Column) -> tuple[Column, Column]:
    """(instant, local day) of a raw date value: numbers are epoch seconds, or
    milliseconds above 1e12, dated in UTC; strings are parsed as ISO 8601,
    'YYYY-MM-DD HH:MM:SS' or RFC 822 and dated in their own offset."""
    k = vkind(v)
    s = F.try_variant_get(v, "$", "string")
    instant = (
        F.when(k == "NUMBER", D.epoch_to_timestamp(F.try_variant_get(v, "$", "double")))
        .when(k == "STRING", D.parse_date_text(s))
    )
    day = F.when(instant.isNotNull(), F.when(k == "NUMBER", D.utc_day(instant)).otherwise(D.local_day_text(s)))
    return instant, day


def text_posted(s: Column) -> tuple[Column, Column]:
    """(instant, local day) of a date given as text."""
    instant = D.parse_date_text(s)
    return instant, F.when(instant.isNotNull(), D.local_day_text(s))


# --- adapters --------------------------------------------------------------------------


def _json_items(p: DataFrame) -> DataFrame:
    """Every element of every usable JSON response, with its position and whether it is an object."""
    items = p.where(F.col("usable") & (F.col("type") != "rss")).select(
        "source_seq", "request_seq", "run_date", "type", F.posexplode("item_list").alias("item_pos", "item")
    )
    items = items.where((F.col("type") != "remoteok_api") | (F.col("item_pos") >= 1))
    return items.select("*", F.schema_of_variant(F.col("item")).startswith("OBJECT").alias("is_object"))


def _mapping(t: str, j: Column, src: Column) -> dict:
    """Raw field values of one JSON item of type ``t``; ``src`` is the catalog struct."""
    def f(path):
        return vfield(j, path)

    board_company = F.coalesce(
        F.when(F.coalesce(src.getField("company_name"), F.lit("")) != "", src.getField("company_name")),
        src.getField("board"),
        F.lit(""),
    )
    if t == "remotive_api":
        m = dict(company=f("$.company_name"), title=f("$.title"), location=f("$.candidate_required_location"),
                 url=f("$.url"), posted=f("$.publication_date"), description=f("$.description"),
                 job_type=f("$.job_type"), ats_job_id=f("$.id"))
    elif t == "jobicy_api":
        m = dict(company=f("$.companyName"), title=f("$.jobTitle"), location=f("$.jobGeo"), url=f("$.url"),
                 posted=f("$.pubDate"), description=f("$.jobDescription"), job_type=f("$.jobType"),
                 ats_job_id=f("$.id"))
    elif t == "remoteok_api":
        m = dict(company=f("$.company"), title=f("$.position"), location=f("$.location"), url=f("$.url"),
                 posted=f("$.epoch"), description=f("$.description"), job_type=None, ats_job_id=f("$.id"))
    elif t == "arbeitnow_api":
        m = dict(company=f("$.company_name"), title=f("$.title"), location=f("$.location"), url=f("$.url"),
                 posted=f("$.created_at"), description=f("$.description"), job_type=f("$.job_types"),
                 ats_job_id=f("$.slug"))
    elif t == "himalayas_api":
        m = dict(company=vfirst(f("$.companyName"), f("$.company.name")), title=f("$.title"),
                 location=vfirst(f("$.locationRestrictions"), f("$.location")),
                 url=vfirst(f("$.applicationLink"), f("$.jobUrl")), posted=f("$.createdAt"),
                 description=f("$.description"), job_type=f("$.employmentType"), ats_job_id=f("$.id"))
    elif t == "greenhouse":
        m = dict(company=board_company, title=f("$.title"), location=f("$.location"), url=f("$.absolute_url"),
                 posted=f("$.updated_at"), description=f("$.content"), job_type=None, ats_job_id=f("$.id"))
    elif t == "lever":
        m = dict(company=board_company, title=f("$.text"),
                 location=vfirst(f("$.categories.location"), f("$.categories.allLocations")),
                 url=f("$.hostedUrl"), posted=f("$.createdAt"),
                 description=vfirst(f("$.descriptionPlain"), f("$.description")),
                 job_type=f("$.categories.commitment"), ats_job_id=f("$.id"))
    elif t == "ashby":
        m = dict(company=board_company, title=f("$.title"), location=vfirst(f("$.locationName"), f("$.location")),
                 url=vfirst(f("$.jobUrl"), f("$.applyUrl")), posted=f("$.publishedAt"),
                 description=vfirst(f("$.descriptionHtml"), f("$.description")),
                 job_type=f("$.employmentType"), ats_job_id=f("$.id"))
    else:
        raise ValueError(t)
    return m


def before_empty_page(rows: DataFrame, p: DataFrame) -> DataFrame:
    """``rows`` without what arbeitnow pages hold from the first usable page on whose list is empty.

    That page is looked up in the responses ``p`` by source and run date."""
    cut = (
        p.where(F.col("usable") & (F.col("type") == "arbeitnow_api") & (F.col("items") == 0))
        .groupBy("source_seq", "run_date")
        .agg(F.min("request_seq").alias("stop_at"))
    )
    before_stop = F.col("stop_at").isNull() | (F.col("request_seq") < F.col("stop_at"))
    return rows.join(cut, ["source_seq", "run_date"], "left").where((F.col("type") != "arbeitnow_api") | before_stop).drop("stop_at")


def json_postings(p: DataFrame, catalog: DataFrame, all_pages: bool = False) -> DataFrame:
    """Raw postings of all usable JSON responses (object items only).

    Arbeitnow keeps only items with a truthy ``remote``, and pages before the
    first empty one.  With ``all_pages`` those after it stay, for callers that
    don't know all pages yet."""
    items = _json_items(p).where("is_object")
    if not all_pages:
        items = before_empty_page(items, p)
    remote = F.try_variant_get(F.col("item"), "$.remote", "variant")
    items = items.where((F.col("type") != "arbeitnow_api") | ~vempty(remote))
    items = items.join(catalog, "source_seq", "left")
    src = F.struct(F.col("company_name"), F.col("board"))
    mappings = {typ: _mapping(typ, F.col("item"), src) for typ in JSON_TYPES}
    t = F.col("type")
    board_typed = ("greenhouse", "lever", "ashby")

    def routed(name: str) -> Column:
        """The raw VARIANT value of field ``name`` for each item's type."""
        expr = None
        for typ, m in mappings.items():
            v = m[name]
            if v is None or (name == "company" and typ in board_typed):
                continue
            expr = F.when(t == typ, v) if expr is None else expr.when(t == typ, v)
        return expr

    fields = ("company", "title", "location", "url", "description", "job_type", "ats_job_id")
    # Stage 1: pick each field's raw value; stage 2: flatten it to text.  The
    # raw values are columns by then, so flattening refers to them by name.
    step = items.select(
        "source_seq", "request_seq", "item_pos", "run_date", "type",
        mappings["greenhouse"]["company"].alias("__board_company"),
        *[routed(n).alias(f"__{n}") for n in fields],
        routed("posted").alias("posted_raw"),
    )
    texts = {n: vtext(F.col(f"__{n}")) for n in fields if n != "ats_job_id"}
    texts["company"] = F.when(t.isin(*board_typed), F.col("__board_company")).otherwise(texts["company"])
    texts["ats_job_id"] = vid(F.col("__ats_job_id"))
    step = step.select(
        "source_seq", "request_seq", "item_pos", "run_date", "type",
        *[c.alias(n) for n, c in texts.items()],
        "posted_raw",
    )
    instant, day = vposted(F.col("posted_raw"))
    return step.select("*", instant.alias("posted"), day.alias("posted_day")).drop("posted_raw")


def rss_postings(p: DataFrame, catalog: DataFrame) -> DataFrame:
    """Raw postings of usable RSS responses: one per channel item.

    With title format ``company_colon_title`` a cleaned title holding a colon
    splits at its first colon into company and title."""
    items = p.where(F.col("usable") & (F.col("type") == "rss")).select(
        "source_seq", "request_seq", "run_date", "type", F.posexplode("rss_items").alias("item_pos", "it")
    )
    items = items.join(catalog, "source_seq", "left")
    title = T.clean_text(F.col("it.title"))
    split = (F.col("title_format") == "company_colon_title") & F.contains(title, F.lit(":"))
    head = F.trim(F.split_part(title, F.lit(":"), F.lit(1)))
    tail = F.trim(F.regexp_extract(title, r"^[^:]*:(.*)$", 1))
    company = F.coalesce(
        F.when(split & (head != ""), head),
        F.when(F.coalesce(F.col("default_company"), F.lit("")) != "", F.col("default_company")),
        F.lit(""),
    )
    link = T.clean_text(F.col("it.link"))
    posted_text = F.coalesce(F.when(F.coalesce(F.col("it.pubDate"), F.lit("")) != "", F.col("it.pubDate")), F.col("it.date"))
    instant, day = text_posted(posted_text)
    return items.select(
        "source_seq", "request_seq", "item_pos", "run_date", "type",
        company.alias("company"),
        F.when(split, tail).otherwise(title).alias("title"),
        F.coalesce(F.col("default_location"), F.lit("Remote")).alias("location"),
        link.alias("url"),
        F.coalesce(F.col("it.description"), F.lit("")).alias("description"),
        F.lit("").alias("job_type"),
        link.alias("ats_job_id"),
        instant.alias("posted"),
        day.alias("posted_day"),
    )


def canonical(raw: DataFrame, facts: DataFrame) -> DataFrame:
    """Clean text fields and stamp source name, label and trust."""
    j = raw.join(facts, "source_seq", "left")
    return j.select(
        "source_seq",
        "request_seq",
        F.col("item_pos").cast("int").alias("item_pos"),
        "run_date",
        F.coalesce(F.col("name"), F.lit("")).alias("source"),
        F.coalesce(F.col("label"), F.lit("")).alias("source_type"),
        F.coalesce(F.col("trust"), F.lit(0)).cast("int").alias("trust_score"),
        *[T.clean_text(F.col(c)).alias(c) for c in ("company", "title", "location", "url")],
        "posted",
        "posted_day",
        T.clean_text(F.col("description")).alias("description"),
        T.clean_text(F.col("job_type")).alias("job_type"),
        F.coalesce(F.col("ats_job_id"), F.lit("")).alias("ats_job_id"),
    )
