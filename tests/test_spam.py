"""Spam scores on reviews that the model has not seen, and on odd reviews made up for the tests."""

from pyspark.sql import functions as F

from tidemark.operators.spam import score_spam
from tidemark.sources.schemas import FEED_LISTINGS
from tidemark.sources.tables import read_table


def test_scores_rank_held_out_reviews(spark, sf001):
    feed, reviews = read_table(spark, sf001.replace("sf0.01", "sf0.1"), "feed_listings"), read_table(spark, sf001.replace("sf0.01", "sf0.1"), "listing_reviews")
    held_out = F.crc32("link") % 5 == 0
    scored = score_spam(feed, reviews.where(~held_out)).checkpoint()
    assert scored.count() == feed.select("link").distinct().count() == scored.where("score between 0 and 1").count()
    verdict = F.lower(F.trim("verdict"))
    seen = scored.join(reviews.where(held_out & verdict.isin("spam", "ok")).select("link", (verdict == "spam").alias("spam")), "link").toPandas()
    ranks = seen["score"].rank()
    spam, ok = seen["spam"].sum(), (~seen["spam"]).sum()
    assert (ranks[seen["spam"]].sum() - spam * (spam + 1) / 2) / (spam * ok) > 0.77


def test_without_two_kinds_of_verdicts_there_is_nothing_to_learn(spark):
    feed = spark.createDataFrame([("s", "r", link) for link in ("a", "a", "b")], "source string, run_id string, link string")
    feed = feed.select(*[F.col(f.name) if f.name in feed.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in FEED_LISTINGS])

    def scores(*reviews):
        return sorted((r.link, r.score, r.is_spam) for r in score_spam(feed, spark.createDataFrame(reviews, "link string, verdict string")).collect())

    assert scores(("a", " SPAM ")) == [("a", 1.0, True), ("b", 1.0, True)]
    assert scores(("a", "spam"), ("a", "ok"), ("b", None), ("z", "ok")) == [("a", 0.0, False), ("b", 0.0, False)]
