"""Spam scores of listings, learnt from readers' verdicts.

Spam is told by how often a text uses words that many listings use, such as calls to write or to pay, and
by missing pictures and odd prices.  The weights come from a logistic regression, whose penalty keeps
single wrong verdicts from counting for much.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import price_amount

# Words that this share of the listings use, and how many of them at most.
WORD_SHARE, WORDS = 0.02, 2000

PENALTY = 0.01

FIELDS = ["words", "log_price", "log_words", "images", "no_images", "no_price", "no_coords"]


def newest_listings(feed: DataFrame) -> DataFrame:
    """One row per link, as written last: link, title, desc, price, coords and image_urls."""
    listing = F.struct("updated", "run_id", "title", "desc", "price", "coords", "image_urls")
    return feed.groupBy("link").agg(F.max(listing).alias("l")).select("link", "l.title", "l.desc", "l.price", "l.coords", "l.image_urls")


def reader_verdicts(reviews: DataFrame) -> DataFrame:
    """(link, label): 1.0 where most readers who made up their mind saw spam, 0.0 where most did not.

    Case and blanks around a verdict do not count; links on which readers are evenly split have no row.
    """
    verdict = F.lower(F.trim("verdict"))
    votes = reviews.where(verdict.isin("spam", "ok")).groupBy("link").agg(F.avg((verdict == "spam").cast("double")).alias("share"))
    return votes.where("share != 0.5").select("link", (F.col("share") > 0.5).cast("double").alias("label"))


def described(listings: DataFrame) -> DataFrame:
    """(link, tokens) and the plain features of every listing."""
    text = F.lower(F.concat_ws(" ", "title", "desc"))
    tokens = F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda x: x != "")
    price, images = price_amount(F.col("price")).cast("double"), F.size(F.coalesce("image_urls", F.array().cast("array<string>")))
    return listings.select(
        "link", tokens.alias("tokens"), F.log1p(F.size(tokens)).alias("log_words"), F.coalesce(F.log1p(F.greatest(price, F.lit(0.0))), F.lit(0.0)).alias("log_price"),
        price.isNull().cast("double").alias("no_price"), images.cast("double").alias("images"), (images == 0).cast("double").alias("no_images"),
        F.col("coords").isNull().cast("double").alias("no_coords"))


def score_spam(feed: DataFrame, reviews: DataFrame) -> DataFrame:
    """(link, score, is_spam) for every link of ``feed``.

    ``reviews`` (link, verdict) are what readers said of some listings: spam, ok or anything else, which is
    left out.  ``score`` is the probability of spam, and ``is_spam`` marks scores from 0.5 on.  A listing is
    judged by its own fields as written last, whether or not it has been reviewed.  If all verdicts agree
    there is nothing to learn from, and every listing gets that verdict; without verdicts, 0.
    """
    listings = described(newest_listings(feed)).checkpoint()
    verdicts = listings.select("link").join(reader_verdicts(reviews), "link").checkpoint()
    labels = [row.label for row in verdicts.select("label").distinct().collect()]
    if len(labels) < 2 or listings.where(F.size("tokens") > 0).isEmpty():
        score = max(labels, default=0.0)
        return listings.select("link", F.lit(score).alias("score"), F.lit(score >= 0.5).alias("is_spam"))

    counter = CountVectorizer(inputCol="tokens", outputCol="counts", minDF=WORD_SHARE, vocabSize=WORDS).fit(listings)
    # A word's evidence grows with its number, but less so in a long text.
    rates = array_to_vector(F.transform(vector_to_array("counts"), lambda n: n / F.sqrt(F.size("tokens") + 1.0)))
    ready = counter.transform(listings).withColumn("words", rates)
    ready = VectorAssembler(inputCols=FIELDS, outputCol="features").transform(ready).select("link", "features")
    model = LogisticRegression(regParam=PENALTY).fit(ready.join(verdicts, "link"))
    score = vector_to_array("probability")[1]
    return model.transform(ready).select("link", score.alias("score"), (score >= 0.5).alias("is_spam"))
