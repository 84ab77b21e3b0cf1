"""Declared schemas of every input and output table (no inference on read)."""

from pyspark.sql import types as T

S, L, I, D, TS, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.TimestampType(), T.BooleanType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


COORDS = _struct(("lat", D), ("lon", D))

CAPTURES = _struct(
    ("capture_id", L), ("source", S), ("run_ts", TS), ("scope", S), ("kind", S), ("page_no", I),
    ("request_url", S), ("url", S), ("status", I), ("html", S), ("arrived_at", TS),
)

FEED_LISTINGS = _struct(
    ("source", S), ("run_id", S), ("id", S), ("link", S), ("title", S), ("desc", S), ("listedby", S),
    ("price", S), ("coords", COORDS), ("posted", TS), ("updated", TS), ("begin", TS), ("end", TS),
    ("attrs", T.ArrayType(S)), ("image_urls", T.ArrayType(S)),
)

RUN_LOG = _struct(("source", S), ("run_id", S), ("run_ts", TS), ("status", S), ("size_kb", L))
TIME_MARKS = _struct(("source", S), ("run_id", S), ("scope", S), ("watermark", TS))
URL_MARKS = _struct(("source", S), ("run_id", S), ("rank", I), ("url", S))
WEEK_MARKS = _struct(("source", S), ("run_id", S), ("week", T.DateType()))
SWEEP_MARKS = _struct(("source", S), ("run_id", S), ("shard", I), ("id", S))
CATALOG_RECORDS = _struct(("id", S), ("shard", I), ("link", S), ("title", S), ("price", S), ("posted", TS))
CATALOG_INDEX = _struct(("shard", I), ("index_name", S), ("id", S), ("score", D))
GAZETTEER = _struct(("line_no", L), ("line", S))
SAVED_SEARCHES = _struct(("search_id", L), ("source", S), ("url", S), ("created_at", TS))
LISTING_REVIEWS = _struct(("review_id", L), ("link", S), ("verdict", S), ("reviewed_at", TS))
POSTAL_CENTROIDS = _struct(("postal", S), ("lat", D), ("lon", D))

TABLES = {
    "captures": CAPTURES,
    "feed_listings": FEED_LISTINGS,
    "run_log": RUN_LOG,
    "time_marks": TIME_MARKS,
    "url_marks": URL_MARKS,
    "week_marks": WEEK_MARKS,
    "sweep_marks": SWEEP_MARKS,
    "catalog_records": CATALOG_RECORDS,
    "catalog_index": CATALOG_INDEX,
    "gazetteer": GAZETTEER,
    "saved_searches": SAVED_SEARCHES,
    "postal_centroids": POSTAL_CENTROIDS,
    "listing_reviews": LISTING_REVIEWS,
}

# Kinds of state the ingest and sweep jobs save, and the table holding each.
STATE_TABLES = {"time": "time_marks", "url": "url_marks", "week": "week_marks", "sweep": "sweep_marks"}
