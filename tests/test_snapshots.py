import pytest

from tests.compare import assert_same, duck
from tidemark.plans import snapshot_jobs as sj

CASES = [
    ("current_run", sj.CURRENT_RUN_SQL),
    ("baseline_run", sj.BASELINE_RUN_SQL),
    ("high_water_id", sj.HIGH_WATER_ID_SQL),
    ("listing_post_ids", sj.LISTING_POST_IDS_SQL),
    ("snapshot_new_since_baseline", sj.SNAPSHOT_NEW_SINCE_BASELINE_SQL),
    ("snapshot_vanished_since_baseline", sj.SNAPSHOT_VANISHED_SINCE_BASELINE_SQL),
    ("new_listings", sj.NEW_LISTINGS_SQL),
    ("vanished_listings", sj.VANISHED_LISTINGS_SQL),
    ("daily_listing_flow", sj.DAILY_LISTING_FLOW_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_expected_sql(spark, sf001, name, sql):
    assert_same(getattr(sj, name)(spark, sf001), duck(sf001), sql)


def test_new_and_vanished_worked_case(spark):
    # Invented rows: baseline ids 98, 99, 100; current ids 97, 100, 101, 1000.
    from tidemark.operators import snapshots as snap

    def rows(run, ids):
        return [("s", run, f"https://x.example/a/{i}.html") for i in ids]

    feed = spark.createDataFrame(rows("r1", [98, 99, 100]) + rows("r2", [97, 100, 101, 1000]) + [("s", "r2", "https://x.example/no-id")],
                                 "source string, run_id string, link string")
    pairs = spark.createDataFrame([("s", "r2", "r1")], "source string, current_run_id string, baseline_run_id string")
    assert sorted(r.post_id for r in snap.new_listings(feed, pairs).collect()) == [101, 1000]
    assert sorted(r.post_id for r in snap.vanished_listings(feed, pairs).collect()) == [98, 99]


def test_baseline_lag_is_inclusive(spark):
    import datetime as dt
    from tidemark.operators import snapshots as snap

    t = dt.datetime
    runs = spark.createDataFrame(
        [("s", "a", t(2018, 3, 12, 10), "committed"), ("s", "b", t(2018, 3, 13, 11), "archived"),
         ("s", "c", t(2018, 3, 13, 11, 0, 1), "committed"), ("s", "d", t(2018, 3, 14, 10), "committed")],
        "source string, run_id string, run_ts timestamp, status string")
    current = runs.where("run_id = 'd'").select("source", "run_id", "run_ts")
    out = snap.baseline_pairs(runs, current).collect()
    assert [(r.current_run_id, r.baseline_run_id) for r in out] == [("d", "b")]
