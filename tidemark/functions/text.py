"""Column expressions over listing text: post ids, prices, titles and small string rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Classified post ids are the digits of the first "/<digits>.html" in a link.
POST_ID_PATTERN = r"/(\d+)\.html"
# First number of a price text: digits with thousands commas and an optional decimal part.
PRICE_PATTERN = r"(\d[\d,]*(?:\.\d+)?)"
PRICE_TYPE = "decimal(12,2)"


def post_id(link: Column) -> Column:
    """Numeric post id of a listing link; NULL without a match or on overflow."""
    return F.regexp_extract(link, POST_ID_PATTERN, 1).try_cast("bigint")


def price_amount(price: Column) -> Column:
    """'$1,850' -> 1850.00, '$1200/mo' -> 1200.00; NULL when the text has no digits."""
    number = F.regexp_extract(F.trim(price), PRICE_PATTERN, 1)
    return F.regexp_replace(number, ",", "").try_cast(PRICE_TYPE)


def last_number(text: Column) -> Column:
    """The last run of digits in a text, as a string."""
    return F.try_element_at(F.regexp_extract_all(text, F.lit(r"(\d+)"), F.lit(1)), F.lit(-1))


def compose_title(main: Column, suffix: Column) -> Column:
    """Main title text or 'No title', followed by the suffix text or nothing."""
    return F.concat(F.coalesce(F.nullif(main, F.lit("")), F.lit("No title")), F.coalesce(suffix, F.lit("")))


def strip_newlines(text: Column) -> Column:
    """Remove line feeds (and nothing else)."""
    return F.translate(text, "\n", "")


def first_nonempty(first: Column, fallback: Column) -> Column:
    """``first`` unless it is NULL or the empty string, else ``fallback``."""
    return F.coalesce(F.nullif(first, F.lit("")), fallback)


def bedrooms(attrs: Column) -> Column:
    """Bedroom count from the first attribute of the form '<n>BR'."""
    hit = F.filter(attrs, lambda a: a.rlike(r"\d+BR"))
    return F.regexp_extract(F.try_element_at(hit, F.lit(1)), r"(\d+)BR", 1).try_cast("int")
