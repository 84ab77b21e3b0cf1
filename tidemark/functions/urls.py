"""Column expressions over URLs: canonical form, parameters, hosts and listing paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme :// authority path ?query #fragment
URL_PATTERN = r"^([A-Za-z][A-Za-z0-9+.\-]*)://([^/?#]*)([^?#]*)(\?[^#]*)?(#.*)?$"


def _params(query: Column) -> Column:
    """Query text (without '?') as an array of struct(k, v), in order; bare keys get ''."""
    parts = F.filter(F.split(query, "&"), lambda p: p != F.lit(""))
    return F.transform(
        parts,
        lambda p: F.struct(
            F.substring_index(p, "=", 1).alias("k"),
            F.when(F.instr(p, "=") > 0, F.substring(p, F.instr(p, "=") + 1, F.length(p))).otherwise(F.lit("")).alias("v"),
        ),
    )


def canonical_url(url: Column, set_key: str | None = None, set_value: Column | None = None) -> Column:
    """Canonical form of an absolute URL, optionally with one parameter set.

    Scheme and host are lower-cased, the path is kept, the fragment removed.
    Parameters with blank values are dropped, the last of a repeated key wins,
    and keys are sorted in code-point order.  Applying it twice changes nothing.
    Text that is not an absolute URL is returned unchanged.
    """
    scheme = F.regexp_extract(url, URL_PATTERN, 1)
    host = F.regexp_extract(url, URL_PATTERN, 2)
    path = F.regexp_extract(url, URL_PATTERN, 3)
    query = F.regexp_replace(F.regexp_extract(url, URL_PATTERN, 4), r"^\?", "")
    kept = F.filter(_params(query), lambda x: x["v"] != F.lit(""))
    if set_key is not None:
        kept = F.concat(
            F.filter(kept, lambda x: x["k"] != F.lit(set_key)),
            F.array(F.struct(F.lit(set_key).alias("k"), set_value.alias("v"))),
        )
        kept = F.filter(kept, lambda x: x["v"].isNotNull() & (x["v"] != F.lit("")))
    empty = F.array().cast("array<struct<k:string,v:string>>")
    last = F.aggregate(kept, empty, lambda acc, x: F.concat(F.filter(acc, lambda y: y["k"] != x["k"]), F.array(x)))
    joined = F.array_join(F.transform(F.array_sort(last), lambda x: F.concat(x["k"], F.lit("="), x["v"])), "&")
    canon = F.concat(
        F.lower(scheme), F.lit("://"), F.lower(host), path,
        F.when(joined == F.lit(""), F.lit("")).otherwise(F.concat(F.lit("?"), joined)),
    )
    return F.when(url.rlike(URL_PATTERN), canon).otherwise(url)


def host(url: Column) -> Column:
    """Lower-cased host name (no user info, no port) of an absolute URL."""
    authority = F.regexp_extract(url, URL_PATTERN, 2)
    return F.lower(F.regexp_replace(F.regexp_replace(authority, r"^.*@", ""), r":\d*$", ""))


def url_path(url: Column) -> Column:
    return F.regexp_extract(url, URL_PATTERN, 3)


def listing_site(link: Column) -> Column:
    """Site of a listing link: the first label of its host."""
    return F.nullif(F.substring_index(host(link), ".", 1), F.lit(""))


def _listing_dirs(link: Column) -> Column:
    """Directory segments of a listing path before the listing file and an optional 'd/<slug>' part."""
    rest = F.regexp_replace(url_path(link), r"(/d/[^/]*)?/[^/]*$", "")
    return F.filter(F.split(rest, "/"), lambda s: s != F.lit(""))


def listing_area(link: Column) -> Column:
    """Area of a listing link '/<area>/<category>/...'; NULL for '/<category>/...'."""
    dirs = _listing_dirs(link)
    return F.when(F.size(dirs) == 2, F.element_at(dirs, 1))


def listing_category(link: Column) -> Column:
    """Category of a listing link: the last directory segment of '/<area>/<category>/' or '/<category>/'."""
    dirs = _listing_dirs(link)
    return F.when(F.size(dirs).isin(1, 2), F.element_at(dirs, -1))


def sibling_url(base: Column, relative: Column) -> Column:
    """Resolve a relative path without dots against ``base``: it replaces the last path segment."""
    stem = F.regexp_replace(F.regexp_replace(base, r"[?#].*$", ""), r"[^/]*$", "")
    return F.concat(stem, relative)


def domain_allowed(url: Column, allowed: list[str]) -> Column:
    """Host equals an allowed domain or is a subdomain of one; an empty list allows all."""
    if not allowed:
        return F.lit(True)
    h = host(url)
    test = F.lit(False)
    for d in allowed:
        d = d.lower()
        test = test | (h == F.lit(d)) | h.endswith("." + d)
    return url.rlike(URL_PATTERN) & test
