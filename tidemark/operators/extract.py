"""Extraction operators: captured pages in, typed rows out.

Each operator runs one pass of the page rules in ``tidemark.functions.html``
over Arrow batches with ``mapInArrow`` and types the raw texts with Spark
expressions afterwards.  Page bodies never cross a shuffle: repeated
deliveries of a capture are identical, so copies are dropped on the narrow
extracted rows (keyed by ``capture_id``) rather than on the raw table.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from tidemark.functions import html as H
from tidemark.functions.text import compose_title, last_number, strip_newlines
from tidemark.functions.times import page_time

S = T.StringType()
PAGE_KEYS = ["capture_id", "source", "run_ts", "scope", "kind", "page_no", "request_url", "url"]

LINK = T.StructType([
    T.StructField("pos", T.IntegerType()), T.StructField("pid", S),
    T.StructField("href", S), T.StructField("url", S),
])
INDEX_FIELDS = T.StructType([
    T.StructField("links", T.ArrayType(LINK)), T.StructField("ban_pid", S),
    T.StructField("next_href", S), T.StructField("next_url", S),
])
CLASSIFIED_FIELDS = T.StructType([
    T.StructField("times", T.ArrayType(S)), T.StructField("desc", S), T.StructField("title_main", S),
    T.StructField("title_suffix", S), T.StructField("info_text", S), T.StructField("price", S),
    T.StructField("lat_text", S), T.StructField("lon_text", S),
    T.StructField("attrs", T.ArrayType(S)), T.StructField("image_urls", T.ArrayType(S)),
])
OWNER_FIELDS = T.StructType([
    T.StructField("desc", S), T.StructField("title", S), T.StructField("id", S), T.StructField("listedby", S),
])
NEWSLETTER_ENTRY = T.StructType(
    [T.StructField(name, S) for name in (
        "id", "slug", "headline", "name", "description", "about_you", "subcategory_key",
        "geo_neighborhood", "geo_city", "price", "start_date", "end_date",
    )]
    + [T.StructField("newsletter", T.StructType([T.StructField("email_date", S)]))]
)
NEWSLETTER_DOC = T.StructType([T.StructField("initialListings", T.ArrayType(NEWSLETTER_ENTRY))])


def map_pages(pages: DataFrame, fields: T.StructType, rule: Callable[[str | None, str | None], dict]) -> DataFrame:
    """Apply ``rule(html, page_url)`` to every page; keep the page keys and add the rule's fields.

    ``page_url`` is the address after redirects, or the requested one when the
    capture has none.
    """
    keys = [c for c in PAGE_KEYS if c in pages.columns]
    schema = T.StructType([pages.schema[c] for c in keys] + list(fields.fields))
    arrow = to_arrow_schema(fields)
    src = pages.select(*keys, F.coalesce("url", "request_url").alias("_base"), "html")

    def run(batches):
        for batch in batches:
            results = [rule(h, b) for h, b in zip(batch.column("html").to_pylist(), batch.column("_base").to_pylist())]
            found = [pa.array([r.get(f.name) for r in results], f.type) for f in arrow]
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keys] + found, names=keys + arrow.names)

    return src.mapInArrow(run, schema)


def select_html(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """The page keys and, for each rule, an array of what it selects on the page, in document order.

    A rule is a selector (see :class:`tidemark.functions.html.Selectors`) for the direct texts of its
    elements, or a selector followed by ``@name`` for that attribute's values.  All rules are filled in one
    walk of a page; a null body selects nothing.
    """
    parts = {name: rule.partition("@") for name, rule in rules.items()}
    selectors = H.Selectors({name: path for name, (path, _, _) in parts.items()})

    def rule(html: str | None, base: str | None) -> dict:
        found = selectors.select(H.parse_html(html))
        return {name: H.attributes(found[name], attribute) if attribute else H.texts(found[name]) for name, (_, _, attribute) in parts.items()}

    return _dedupe(map_pages(pages, T.StructType([T.StructField(name, T.ArrayType(S)) for name in rules]), rule))


def _dedupe(df: DataFrame) -> DataFrame:
    return df.dropDuplicates(["capture_id"])


def seed_pages(pages: DataFrame) -> DataFrame:
    fields = T.StructType([T.StructField("facets", T.ArrayType(S))])
    return _dedupe(map_pages(pages, fields, lambda h, b: {"facets": H.seed_facets(h)}))


def index_pages(pages: DataFrame, layout: str) -> DataFrame:
    """One row per index page: its result or card links (array), banner pid and resolved next link."""
    rule = H.owner_index if layout == "owner" else H.classified_index
    df = map_pages(pages, INDEX_FIELDS, rule)
    df = df.withColumn("next_url", F.when(F.col("next_href") != "", F.col("next_url")))
    return _dedupe(df)


def classified_details(pages: DataFrame, copies: bool = False) -> DataFrame:
    """One typed listing record per classified detail page.

    With ``copies`` repeated deliveries stay, for callers that choose among a request's captures anyway.
    """
    raw = map_pages(pages, CLASSIFIED_FIELDS, lambda h, b: H.classified_detail(h))
    raw = raw if copies else _dedupe(raw)
    return raw.select(
        *[c for c in PAGE_KEYS if c in raw.columns],
        last_number(F.col("info_text")).alias("id"),
        F.coalesce("url", "request_url").alias("link"),
        compose_title(F.col("title_main"), F.col("title_suffix")).alias("title"),
        F.col("desc"),
        F.col("price"),
        F.trim("lat_text").try_cast("double").alias("lat"),
        F.trim("lon_text").try_cast("double").alias("lon"),
        page_time(F.try_element_at("times", F.lit(1))).alias("posted"),
        page_time(F.try_element_at("times", F.lit(-1))).alias("updated"),
        F.col("attrs"),
        F.col("image_urls"),
        (F.size("times") > 0).alias("has_dates"),
    )


def owner_details(pages: DataFrame) -> DataFrame:
    """One typed listing record per owner-layout detail page."""
    raw = _dedupe(map_pages(pages, OWNER_FIELDS, lambda h, b: H.owner_detail(h)))
    return raw.select(
        *[c for c in PAGE_KEYS if c in raw.columns],
        F.col("id"),
        F.coalesce("url", "request_url").alias("link"),
        strip_newlines(F.col("title")).alias("title"),
        F.col("desc"),
        strip_newlines(F.col("listedby")).alias("listedby"),
    )


def newsletter_entries(pages: DataFrame) -> DataFrame:
    """One row per element of the page's embedded ``initialListings`` array, ``pos`` from 0."""
    fields = T.StructType([T.StructField("props", S)])
    raw = _dedupe(map_pages(pages, fields, lambda h, b: {"props": H.newsletter_props(h)}))
    doc = F.from_json("props", NEWSLETTER_DOC, {"mode": "PERMISSIVE"})
    entries = raw.select(
        *[c for c in PAGE_KEYS if c in raw.columns],
        F.coalesce("url", "request_url").alias("page_url"),
        F.posexplode(doc["initialListings"]).alias("pos", "e"),
    )
    return entries.select(
        *[c for c in PAGE_KEYS if c in raw.columns], "page_url", F.col("pos").cast("int").alias("pos"),
        *[F.col("e")[n].alias(n) for n in NEWSLETTER_ENTRY.fieldNames() if n != "newsletter"],
        F.col("e")["newsletter"]["email_date"].alias("email_date"),
    )


def sweep_pages(pages: DataFrame) -> DataFrame:
    """Sweep captures labelled dead or not."""
    fields = T.StructType([T.StructField("dead", T.BooleanType())])
    return _dedupe(map_pages(pages, fields, lambda h, b: {"dead": H.dead_page(h)}))


def time_texts(pages: DataFrame) -> DataFrame:
    """Every ``datetime`` attribute text of the pages' ``time`` elements."""
    fields = T.StructType([T.StructField("texts", T.ArrayType(S))])
    df = _dedupe(map_pages(pages, fields, lambda h, b: {"texts": H.page_times(h)}))
    return df.select(F.explode("texts").alias("text"))


def anchor_pairs(pages: DataFrame, layout: str) -> DataFrame:
    """(page url, href, resolved url) of every anchor inside result rows or listing headers."""
    link = T.StructType([T.StructField("href", S), T.StructField("url", S)])
    fields = T.StructType([T.StructField("anchors", T.ArrayType(link))])

    def rule(h, b):
        return {"anchors": [{"href": x, "url": H.resolve(b, x)} for x in H.index_anchor_hrefs(h, layout)]}

    df = _dedupe(map_pages(pages, fields, rule))
    return df.select(F.coalesce("url", "request_url").alias("base"), F.explode("anchors").alias("a")).select(
        "base", F.col("a.href").alias("href"), F.col("a.url").alias("url")
    )
