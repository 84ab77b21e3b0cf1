"""Which saved searches to run so that few of them find every listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fewest_searches(pairs: DataFrame) -> DataFrame:
    """(search_id, rank, found, added) of searches taken one by one, always the one that adds most links.

    ``pairs`` are (search_id, link); repeated ones change nothing.  Equal gains go to the smallest
    search_id, and it ends when every link is found.  Links are counted by the set of searches that find
    them.  The driver gets one number for each two searches that share a link, however many links
    there are, and from these it takes searches until two of them overlap; then links are counted again.
    """
    by_link = pairs.groupBy("link").agg(F.array_sort(F.collect_set("search_id")).alias("searches"))
    left = by_link.groupBy("searches").agg(F.count("*").alias("links")).checkpoint()
    plan, found = [], {}
    while True:
        both = left.select("links", "searches", F.explode("searches").alias("a")).select("links", "a", F.explode("searches").alias("b"))
        shared: dict[int, dict[int, int]] = {}
        for row in both.groupBy("a", "b").agg(F.sum("links").alias("links")).collect():
            shared.setdefault(row.a, {})[row.b] = row.links
        gains = {search: others[search] for search, others in shared.items()}
        found = found or dict(gains)
        taken: list[int] = []
        # While those taken share no link, what they take from another search is the sum of what each shares with it.
        while any(gains.values()) and not any(other in shared[taken[-1]] for other in taken[:-1]):
            best = min(gains, key=lambda search: (-gains[search], search))
            plan.append((best, len(plan) + 1, found[best], gains[best]))
            taken.append(best)
            for other, links in shared[best].items():
                gains[other] -= links
        if not taken:
            return pairs.sparkSession.createDataFrame(plan, "search_id long, rank int, found long, added long")
        left = left.where(~F.arrays_overlap("searches", F.array(*map(F.lit, taken)).cast("array<long>")))
