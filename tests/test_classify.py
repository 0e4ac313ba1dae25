"""The classifier cases of the original self-test, as one DataFrame."""

from pyspark.sql import functions as F

from jobleads.operators import qualify as Q

TITLE = "Senior Backend Engineer"

RESTRICTED_LOCATIONS = [
    "Remote, Germany", "Remote in Europe", "Remote US only", "United States", "Canada", "UK", "EMEA",
    "LATAM", "APAC", "Hybrid", "Onsite", "Must be based in Spain", "Must reside in Canada",
]
RESTRICTED_DESCRIPTIONS = [
    "Work authorization required", "Visa sponsorship not available", "Legally authorized to work in the US",
]
WORLDWIDE_LOCATIONS = [
    "Worldwide", "Remote Worldwide", "Anywhere", "Work from anywhere", "Anywhere in the world", "Global remote",
    "Open globally", "No location restriction", "Location independent", "Globally distributed",
]
WEAK_LOCATIONS = ["Remote", "Fully remote", "Distributed", "Remote first", "Async"]
NON_CORE_TITLES = ["Customer Support Engineer", "Sales Engineer", "Engineering Manager", "Recruiter", "Intern"]
CORE_TITLES = [
    "Senior Backend Engineer", "Full Stack Developer", "DevOps Engineer", "QA Automation Engineer",
    "Machine Learning Engineer",
]


def _cases():
    rows = []
    rows += [(TITLE, loc, "", True, None, None) for loc in RESTRICTED_LOCATIONS]
    rows += [(TITLE, "Remote", d, True, None, None) for d in RESTRICTED_DESCRIPTIONS]
    rows += [(TITLE, loc, "", False, "proven_worldwide", None) for loc in WORLDWIDE_LOCATIONS]
    rows += [(TITLE, loc, "", None, "weak_remote", None) for loc in WEAK_LOCATIONS]
    rows += [(t, "Worldwide", "", None, None, False) for t in NON_CORE_TITLES]
    rows += [(t, "Worldwide", "", None, None, True) for t in CORE_TITLES]
    return rows


def test_forty_one_cases(spark):
    cases = _cases()
    assert len(cases) == 41
    df = spark.createDataFrame(
        [(i, *c) for i, c in enumerate(cases)],
        "case_id int, title string, location string, description string, "
        "expect_restricted boolean, expect_remote_class string, expect_core_role boolean",
    )
    df = df.select(
        "*",
        F.lit("Acme").alias("company"),
        F.lit("https://jobs.example/1").alias("url"),
        F.lit(None).cast("timestamp").alias("posted"),
        F.lit(10).alias("trust_score"),
        F.lit(None).cast(
            "struct<company_domain:string,company_website:string,headcount_bucket:string,headcount_estimate:string,"
            "hq_country:string,company_type:string,target_market_fit:string>"
        ).alias("company_meta"),
    )
    out = Q.featurize(df).collect()
    for r in out:
        if r.expect_restricted is not None:
            assert r.restricted == r.expect_restricted, (r.location, r.description, r.restriction_evidence)
        if r.expect_remote_class is not None:
            assert r.remote_class == r.expect_remote_class, (r.location, r.global_remote_evidence)
        if r.expect_core_role is not None:
            assert (r.role_family != "reject") == r.expect_core_role, (r.title, r.role_family)


def test_evidence_follows_list_order_not_text_position(spark):
    # "hybrid" comes before "us only" in the text but after it in the pattern list.
    df = spark.createDataFrame(
        [("Backend Engineer", "Remote", "Hybrid role. US only.")], "title string, location string, description string"
    )
    df = df.select("*", F.lit("Acme").alias("company"), F.lit("https://a.example/1").alias("url"),
                   F.lit(None).cast("timestamp").alias("posted"), F.lit(10).alias("trust_score"),
                   F.lit(None).cast("struct<headcount_bucket:string,hq_country:string,target_market_fit:string,"
                                     "company_type:string,company_website:string,company_domain:string>").alias("company_meta"))
    r = Q.featurize(df).first()
    assert r.restricted and r.restriction_evidence == "us only"


def test_anywhere_in_a_country_is_unrestricted(spark):
    df = spark.createDataFrame([("Backend Engineer", "Anywhere in Germany", "")], "title string, location string, description string")
    df = df.select("*", F.lit("Acme").alias("company"), F.lit("https://a.example/1").alias("url"),
                   F.lit(None).cast("timestamp").alias("posted"), F.lit(10).alias("trust_score"),
                   F.lit(None).cast("struct<headcount_bucket:string,hq_country:string,target_market_fit:string,"
                                     "company_type:string,company_website:string,company_domain:string>").alias("company_meta"))
    r = Q.featurize(df).first()
    assert not r.restricted and r.remote_class == "proven_worldwide" and r.global_remote_evidence == "anywhere"
