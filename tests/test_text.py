"""Text keys, cleaning, dates and title similarity on hand-derived examples."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from jobleads.functions import dates as D
from jobleads.functions import similarity as SIM
from jobleads.functions import text as T
from jobleads.operators import identity as I


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


def test_keys(spark):
    assert _one(spark, T.company_key, "Acme Co., Ltd.") == "acme"
    assert _one(spark, T.title_key, "Sr. Back-End Engineer II (Remote)") == "back end engineer"
    assert _one(spark, T.title_key, "C++ Developer") == _one(spark, T.title_key, "C# Developer") == "c developer"
    assert _one(spark, T.url_key, "HTTPS://Example.com/Jobs/1/?a=2#x") == "https://example.com/jobs/1"
    assert _one(spark, T.url_key, "") == ":"
    assert _one(spark, T.url_key, "https://a.example/jobs/1;jsessionid=9") == "https://a.example/jobs/1"


def test_clean_text(spark):
    assert _one(spark, T.clean_text, None) == ""
    assert _one(spark, T.clean_text, "<p>Hello&nbsp;<b>world</b></p><script>x()</script>") == "Hello world"
    # Without both angle brackets entities stay as they are.
    assert _one(spark, T.clean_text, "&lt;p&gt;Hi&lt;/p&gt;") == "&lt;p&gt;Hi&lt;/p&gt;"
    assert _one(spark, T.clean_text, "  a  b \n c ") == "a b c"
    assert _one(spark, T.clean_text, "<i>it&apos;s</i>") == "it's"


def test_tags_and_entities_of_any_size(spark):
    assert _one(spark, T.clean_text, "> a <b " + "x" * 80_000).endswith("xxx")
    assert _one(spark, T.clean_text, "a <b " + "k='v' " * 20_000 + "> c") == "a c"
    assert _one(spark, T.clean_text, "<b title='1 > 0'>x</b> it&#146;s &#x92;") == "x it\u2019s \u2019"
    assert _one(spark, T.clean_text, "<p>a&nbsp b &amp c &check; R&D &amp;check; &copy2</p>") == "a b & c \u2713 R&D &check; &copy2"


def test_registered_domain(spark):
    suffixes = spark.createDataFrame([("com",), ("uk",), ("co.uk",), ("city.x.jp",)], "suffix string")
    want = {"a.b.com": "b.com", "com": "", "": "", "x.co.uk": "x.co.uk", "co.uk": "", "www.x.co.uk": "x.co.uk",
            "w.city.x.jp": "w.city.x.jp", "city.x.jp": "", "localhost": "", "10.0.0.1": "", "y.uk": "y.uk"}
    hosts = spark.createDataFrame([(h,) for h in want] + [(None,)], "host string")
    assert {r.host: r.d for r in I.with_domain(hosts, "host", "d", suffixes).collect()} == want | {None: ""}


def test_posting_age(spark):
    rows = [
        (datetime(2024, 1, 23, 12, 0, tzinfo=timezone.utc),),  # 7.5 days before: 7
        (datetime(2024, 2, 5, tzinfo=timezone.utc),),  # future: 0
        (None,),  # undated: 999
    ]
    df = spark.createDataFrame(rows, "p timestamp")
    got = [r.a for r in df.select(D.posting_age(F.col("p"), "2024-01-31T00:00:00Z").alias("a")).collect()]
    assert got == [7, 0, 999]


def test_date_text(spark):
    df = spark.createDataFrame(
        [("Sat, 06 Jan 2024 09:33:23 -0500",), ("2024-01-10 03:17:26",), ("2023-12-30T06:53:12+02:00",), ("junk",)],
        "s string",
    )
    got = df.select(D.parse_date_text(F.col("s")).alias("t"), D.local_day_text(F.col("s")).alias("d")).collect()
    assert got[0].t == datetime(2024, 1, 6, 14, 33, 23)
    assert str(got[0].d) == "2024-01-06"
    assert got[1].t == datetime(2024, 1, 10, 3, 17, 26)
    assert str(got[2].d) == "2023-12-30" and got[2].t == datetime(2023, 12, 30, 4, 53, 12)
    assert got[3].t is None


def test_dates_do_not_depend_on_the_session_zone(spark):
    texts = ["2024-01-10 03:17:26", "2024-01-10", "Sat, 06 Jan 2024 23:33:23", "2024-01-10T03:17:26.5+02:00", "12:30:00", "2024", "junk"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    read = lambda: [r.m for r in df.select(F.unix_micros(D.parse_date_text(F.col("s"))).alias("m")).collect()]
    want = [datetime(2024, 1, 10, 3, 17, 26), datetime(2024, 1, 10), datetime(2024, 1, 6, 23, 33, 23), datetime(2024, 1, 10, 1, 17, 26, 500_000)]
    want = [round(t.replace(tzinfo=timezone.utc).timestamp() * 1e6) for t in want] + [None] * 3
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for z in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", z)
            assert read() == want
            day = spark.range(1).select(D.utc_day(F.timestamp_micros(F.lit(want[2]))).cast("string").alias("d")).first().d
            assert day == "2024-01-06"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def _lcs(a, b):
    prev = [0] * (len(b) + 1)
    for ch in a:
        cur = [0]
        for j, cb in enumerate(b, 1):
            cur.append(prev[j - 1] + 1 if ch == cb else max(prev[j], cur[j - 1]))
        prev = cur
    return prev[-1]


def test_similarity(spark):
    pairs = [
        ("backend engineer", "backend engineer i"),
        ("backend engineer", "backend engineer go"),
        ("data engineer", "date engineers"),
        ("a" * 70, "a" * 69 + "b"),
        ("", "x"),
    ]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select("a", "b", SIM.lcs_length("a", "b").alias("lcs")).collect()
    for r in got:
        assert r.lcs == _lcs(r.a, r.b)
    scores = df.select(SIM.similarity_score(SIM.lcs_length("a", "b"), F.col("a"), F.col("b")).alias("s")).collect()
    assert scores[0].s == 94.12 and scores[1].s == 91.43
