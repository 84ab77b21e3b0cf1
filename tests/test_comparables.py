"""Comparable prices and crawl plans against plain loops, on rows made up for the tests."""

import random
from decimal import Decimal

from tidemark.operators.comparables import comparable_prices
from tidemark.operators.crawl_plan import fewest_searches


def test_no_listings_have_no_comparables(spark):
    empty = spark.createDataFrame([], "post_id long, link string, category string, bedrooms int, amount decimal(12,2), lat double, lon double")
    assert comparable_prices(empty).count() == 0


def test_crawl_plan_equals_a_plain_greedy_cover(spark):
    random.seed(8)
    finds = {s: {random.randint(0, 60) + 40 * (s % 3) for _ in range(random.randint(1, 25))} for s in range(25)}
    finds[30] = set(finds[3])
    pairs = [(s, f"l{x}") for s, links in finds.items() for x in links]
    got = fewest_searches(spark.createDataFrame(pairs + pairs[:9], "search_id long, link string")).orderBy("rank").collect()
    seen, expected = set(), []
    while any(links - seen for links in finds.values()):
        best = min(finds, key=lambda s: (-len(finds[s] - seen), s))
        expected.append((best, len(expected) + 1, len(finds[best]), len(finds[best] - seen)))
        seen |= finds[best]
    assert [tuple(r) for r in got] == expected
    assert fewest_searches(spark.createDataFrame([], "search_id long, link string")).count() == 0
