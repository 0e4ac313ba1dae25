"""Company facts, domains, statistics and run figures on small made-up tables."""

import html

from pyspark.sql import functions as F

from jobleads.functions.text import clean_text
from jobleads.operators import identity


def test_every_entity_name_is_decoded(spark):
    """As the standard library does it, also for entities that stand for parts of others."""
    names = sorted({n for n in html.entities.html5 if n.endswith(";")})
    texts = [f"<b>a&{n}b</b>" for n in names] + ["<i>&amp;lt;</i>", "<i>&AMP;lt; &AMP;bullet;</i>", "<i>&nosuchname; & &bullet</i>"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").select("i", clean_text(F.col("t")).alias("c")).collect()
    plain = lambda t: " ".join(html.unescape(t.replace("<b>", " ").replace("</b>", " ").replace("<i>", " ").replace("</i>", " ")).split())
    assert {texts[r.i]: r.c for r in rows} == {t: plain(t) for t in texts}


def test_registered_domains_by_suffixes_of_any_length(spark):
    suffixes = spark.createDataFrame([(s,) for s in ("example", "co.example", "a.b.c.example", "city.a.b.c.example")], "suffix string")
    hosts = {
        "www.shop.example": "shop.example", "shop.co.example": "shop.co.example", "co.example": "", "x.y.a.b.c.example": "y.a.b.c.example",
        "x.city.a.b.c.example": "x.city.a.b.c.example", "b.c.example": "c.example", "localhost": "", "": "",
    }
    df = spark.createDataFrame([(h,) for h in hosts], "host string")
    assert {r.host: r.domain for r in identity.with_domain(df, "host", "domain", suffixes).collect()} == hosts
