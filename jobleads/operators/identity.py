"""Company identity: registered domains, source metadata and the dedup key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobleads.functions import text as T

def longest_suffix(suffixes: DataFrame) -> int:
    """Labels of the longest listed suffix."""
    return suffixes.agg(F.max(F.size(F.split("suffix", r"\.")))).first()[0] or 0


def with_domain(df: DataFrame, host_col: str, out_col: str, suffixes: DataFrame, longest: int | None = None) -> DataFrame:
    """``df`` with the registered domain of a host: the label before the longest
    listed suffix, a dot and the suffix; '' when the host is empty, unlisted or a bare suffix.

    The host's last label, last two labels and so on, up to ``longest``, are
    looked up in the suffix list, which Spark broadcasts while it is small."""
    host = F.col(host_col)
    longest = longest_suffix(suffixes) if longest is None else longest
    listed = suffixes.select(F.lower("suffix").alias("__suffix")).distinct()
    domain, found = F.lit(""), []
    for n in range(1, longest + 1):
        hit = f"__suffix_{n}"
        found.append(hit)
        df = df.join(listed.withColumnRenamed("__suffix", hit), F.substring_index(host, ".", -n) == F.col(hit), "left")
        longer = F.size(F.split(host, r"\.")) > n
        domain = F.when(F.col(hit).isNotNull(), F.when(longer, F.substring_index(host, ".", -n - 1)).otherwise("")).otherwise(domain)
    return df.withColumn(out_col, domain).drop(*found)


def nonempty(c: Column) -> Column:
    return F.when(F.coalesce(c, F.lit("")) != "", c)


def source_meta(sources: DataFrame) -> DataFrame:
    """Per source_seq, its company facts with top-level domain and website
    filling empty nested ones."""
    m = F.col("company_meta")
    return sources.select(
        "source_seq",
        F.coalesce(nonempty(m.getField("company_domain")), nonempty(F.col("company_domain")), F.lit("")).alias(
            "meta_domain"
        ),
        F.coalesce(nonempty(m.getField("company_website")), nonempty(F.col("company_website")), F.lit("")).alias(
            "meta_website"
        ),
        m.getField("headcount_bucket").alias("headcount_bucket"),
        m.getField("headcount_estimate").alias("headcount_estimate"),
        m.getField("hq_country").alias("hq_country"),
        m.getField("company_type").alias("company_type"),
        m.getField("target_market_fit").alias("target_market_fit"),
    )


def merged_meta_struct(sources: DataFrame) -> DataFrame:
    """(source_seq, company_meta) with the top-level domain and website merged in;
    null when the source has neither metadata nor top-level company facts."""
    m = F.col("company_meta")
    dom = F.coalesce(nonempty(m.getField("company_domain")), nonempty(F.col("company_domain")))
    web = F.coalesce(nonempty(m.getField("company_website")), nonempty(F.col("company_website")))
    merged = F.struct(
        F.coalesce(dom, m.getField("company_domain")).alias("company_domain"),
        F.coalesce(web, m.getField("company_website")).alias("company_website"),
        m.getField("headcount_bucket").alias("headcount_bucket"),
        m.getField("headcount_estimate").alias("headcount_estimate"),
        m.getField("hq_country").alias("hq_country"),
        m.getField("company_type").alias("company_type"),
        m.getField("target_market_fit").alias("target_market_fit"),
    )
    has_any = m.isNotNull() | dom.isNotNull() | web.isNotNull()
    return sources.select("source_seq", F.when(has_any, merged).alias("company_meta"))


def company_identity(df: DataFrame, suffixes: DataFrame, meta_col: str = "company_meta") -> DataFrame:
    """Add company_domain and company_website.

    Domain: the metadata domain as given, else the registered domain of the
    metadata website, else that of the posting URL (``url_c``), else the
    company key (of ``company_c``) without spaces.  Website: the metadata
    website, else 'https://' plus a dotted domain, else ''."""
    meta = F.col(meta_col)
    step = df.select(
        "*",
        F.coalesce(meta.getField("company_website"), F.lit("")).alias("__meta_web"),
        T.url_host(F.coalesce(meta.getField("company_website"), F.lit(""))).alias("__web_host"),
        T.url_host(F.col("url_c")).alias("__url_host"),
    )
    longest = longest_suffix(suffixes)
    for part in ("web", "url"):
        step = with_domain(step, f"__{part}_host", f"__{part}_domain", suffixes, longest)
    domain = F.coalesce(
        nonempty(meta.getField("company_domain")),
        nonempty(F.col("__web_domain")),
        nonempty(F.col("__url_domain")),
        F.replace(T.company_key(F.col("company_c")), F.lit(" "), F.lit("")),
    )
    step = step.withColumn("company_domain", domain)
    website = (
        F.when(F.col("__meta_web") != "", F.col("__meta_web"))
        .when(F.contains(F.col("company_domain"), F.lit(".")), F.concat(F.lit("https://"), F.col("company_domain")))
        .otherwise(F.lit(""))
    )
    return step.withColumn("company_website", website).drop(
        "__meta_web", "__web_host", "__url_host", "__web_domain", "__url_domain"
    )
