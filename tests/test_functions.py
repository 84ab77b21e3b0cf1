"""Column expressions on small invented values, including odd ones."""

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.text import bedrooms, compose_title, last_number, post_id, price_amount
from tidemark.functions.times import anchor_time, page_time, recent_weeks, run_id
from tidemark.functions.urls import canonical_url, domain_allowed, listing_area, listing_category, listing_site


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


def test_post_id(spark):
    assert one(spark, post_id, "https://x.example/a/d/slug/0012345.html") == 12345
    assert one(spark, post_id, "https://x.example/a/1.html?x=/2.html") == 1
    assert one(spark, post_id, "https://x.example/listing/slug") is None
    assert one(spark, post_id, "https://x.example/99999999999999999999999.html") is None
    assert one(spark, post_id, None) is None


def test_price_amount(spark):
    import decimal

    assert one(spark, price_amount, "$1,850") == decimal.Decimal("1850.00")
    assert one(spark, price_amount, " $1200/mo ") == decimal.Decimal("1200.00")
    assert one(spark, price_amount, "1500") == decimal.Decimal("1500.00")
    assert one(spark, price_amount, "ask") is None
    assert one(spark, price_amount, "") is None


def test_last_number_and_title(spark):
    assert one(spark, last_number, "post id: 101") == "101"
    assert one(spark, last_number, "no digits") is None
    df = spark.createDataFrame([("Sunny", " (Astoria)"), (None, None), ("", "x")], "a string, b string")
    got = [r[0] for r in df.select(compose_title(F.col("a"), F.col("b"))).collect()]
    assert got == ["Sunny (Astoria)", "No title", "No titlex"]


def test_bedrooms(spark):
    df = spark.createDataFrame([(["cats ok", "2BR / 1Ba"],), (["studio"],), (None,)], "a array<string>")
    assert [r[0] for r in df.select(bedrooms(F.col("a"))).collect()] == [2, None, None]


def test_canonical_url_is_idempotent(spark):
    urls = [
        "HTTPS://Ex.COM/Path/A?b=2&a=1&c=&a=3#frag",
        "https://x.org/p?z=&y",
        "https://x.org/search?city=any&min=&max=&beds=",
        "https://x.org/p",
    ]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    once = df.select(canonical_url(F.col("u")).alias("c"))
    twice = once.select(canonical_url(F.col("c")).alias("c"))
    got = [r["c"] for r in once.collect()]
    assert got == ["https://ex.com/Path/A?a=3&b=2", "https://x.org/p", "https://x.org/search?city=any", "https://x.org/p"]
    assert got == [r["c"] for r in twice.collect()]


def test_set_query_param(spark):
    df = spark.createDataFrame([("https://n.example/search/que/sub?b=1&nh=3&a=",)], "u string")
    got = df.select(canonical_url(F.col("u"), "nh", F.lit("7"))).first()[0]
    assert got == "https://n.example/search/que/sub?b=1&nh=7"


def test_listing_path_parts(spark):
    df = spark.createDataFrame(
        [("https://metro-ny.classifieds.example/mnh/abo/d/slug/7432892100.html",),
         ("https://metro-ny.classifieds.example/cto/d/slug/7138018400.html",),
         ("https://x.example/que/sub/101.html",)], "l string")
    got = [tuple(r) for r in df.select(listing_site(F.col("l")), listing_area(F.col("l")), listing_category(F.col("l"))).collect()]
    assert got == [("metro-ny", "mnh", "abo"), ("metro-ny", None, "cto"), ("x", "que", "sub")]


def test_domain_allowed(spark):
    df = spark.createDataFrame([("https://a.classifieds.example/x",), ("https://classifieds.example.evil/x",), (None,)], "u string")
    assert [r[0] for r in df.select(domain_allowed(F.col("u"), ["classifieds.example"])).collect()] == [True, False, None]


def test_page_time(spark):
    assert one(spark, page_time, "2018-03-10T09:15:00-0500") == dt.datetime(2018, 3, 10, 14, 15)
    assert one(spark, page_time, "2018-03-12T10:00:00-04:00") == dt.datetime(2018, 3, 12, 14, 0)
    assert one(spark, page_time, "2018-03-12T10:00:00Z") == dt.datetime(2018, 3, 12, 10, 0)
    assert one(spark, page_time, "2018-03-12T10:00:00") == dt.datetime(2018, 3, 12, 10, 0)
    assert one(spark, page_time, "yesterday") is None


def test_anchor_time(spark):
    assert one(spark, anchor_time, "2018-03-14 17:45:10") == dt.datetime(2018, 3, 14, 12, 45, 10)
    assert one(spark, anchor_time, "2018-03-11") == dt.datetime(2018, 3, 11, 13, 0)
    assert one(spark, anchor_time, "2018-11-04") == dt.datetime(2018, 11, 4, 12, 0)
    assert one(spark, anchor_time, "soon") is None


def test_recent_weeks(spark):
    d = dt.date
    df = spark.createDataFrame([(dt.datetime(2018, 3, 14, 12, 59, 59),), (dt.datetime(2018, 3, 14, 13, 0, 0),)], "t timestamp")
    got = [r[0] for r in df.select(recent_weeks(F.col("t"))).collect()]
    assert got[0] == [d(2018, 3, 7), d(2018, 2, 28), d(2018, 2, 21), d(2018, 2, 14)]
    assert got[1] == [d(2018, 3, 14), d(2018, 3, 7), d(2018, 2, 28), d(2018, 2, 21)]


def test_run_id(spark):
    assert one(spark, run_id, dt.datetime(2024, 4, 10, 9, 5, 7), "v timestamp") == "2024-04-10T09-05-07"


def test_python_steps_get_small_batches(spark):
    from tidemark.session import configure

    configure(spark)
    sizes = spark.range(0, 4000, 1, 1).mapInPandas(lambda frames: (x.assign(id=len(x)).head(1) for x in frames), "id long").collect()
    assert max(r.id for r in sizes) <= 500
