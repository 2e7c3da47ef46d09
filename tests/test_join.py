"""Interval join: bounds, bags, null keys, brute force and laws."""

from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import brute
from keytime.plans import correlation, feeds

T0 = datetime(2024, 1, 1, tzinfo=timezone.utc)
MS = timedelta(milliseconds=1)
DAY = timedelta(days=1)

TITLES = [  # label, id, offset from T0
    ("A", 1, timedelta(0)), ("B", 1, timedelta(0)), ("C", 2, timedelta(0)), ("D", 3, timedelta(0)),
    ("E", 4, timedelta(0)), ("N", None, timedelta(0)),
]
TIMES = [
    ("a", 1, timedelta(0)), ("b", 1, timedelta(0)), ("c", 2, MS), ("d", 3, 7 * DAY), ("e", 3, 7 * DAY + MS),
    ("f", 3, -7 * DAY), ("g", 9, timedelta(0)), ("n", None, timedelta(0)),
]


def _frames(spark):
    t = spark.createDataFrame(
        [(0, i, T0 + off, id_, label, None, None) for i, (label, id_, off) in enumerate(TITLES)],
        "topic_partition int, record_offset long, ts timestamp, id long, name string, role string, is_manager boolean")
    w = spark.createDataFrame(
        [(0, i, T0 + off, id_, 8) for i, (label, id_, off) in enumerate(TIMES)],
        "topic_partition int, record_offset long, ts timestamp, title_id long, hours long")
    return t, w


def _labels(df):
    return sorted(TITLES[r["title_offset"]][0] + (TIMES[r["time_offset"]][0] if r["time_offset"] is not None else "-")
                  for r in df.collect())


@pytest.mark.parametrize("window_ms,expected", [
    (0, ["Aa", "Ab", "Ba", "Bb"]),
    (correlation.SEVEN_SECONDS_MS, ["Aa", "Ab", "Ba", "Bb", "Cc"]),
    (correlation.SEVEN_DAYS_MS, ["Aa", "Ab", "Ba", "Bb", "Cc", "Dd", "Df"]),
])
def test_bounds_bags_and_null_keys(spark, window_ms, expected):
    t, w = _frames(spark)
    assert _labels(correlation.typed_pairs(t, w, window_ms)) == expected


def test_left_outer_adds_lonely_titles(spark):
    t, w = _frames(spark)
    got = _labels(correlation.typed_pairs_with_lonely_titles(t, w, correlation.SEVEN_DAYS_MS))
    assert got == ["Aa", "Ab", "Ba", "Bb", "Cc", "Dd", "Df", "E-", "N-"]


@pytest.mark.parametrize("bucket_ms", [1_000, 3_600_000, 86_400_000 * 3])
def test_bucket_width_does_not_change_result(spark, bucket_ms):
    t, w = _frames(spark)
    assert _labels(correlation.typed_pairs(t, w, correlation.SEVEN_DAYS_MS, bucket_ms=bucket_ms)) == \
        ["Aa", "Ab", "Ba", "Bb", "Cc", "Dd", "Df"]


def test_published_value(spark):
    t, w = _frames(spark)
    row = correlation.published(correlation.typed_pairs(t.where("record_offset = 0"), w.where("record_offset = 0"), 0)).first()
    assert row["key"] == "1"
    assert row["value"] == '{"id":1,"name":"A","role":null,"isManager":null,"sumHours":null}'


@pytest.mark.parametrize("window_ms", [0, correlation.SEVEN_SECONDS_MS, correlation.SEVEN_DAYS_MS])
def test_pairs_match_brute_force(spark, sf001, window_ms):
    expected = brute.pairs(brute.titles(sf001), brute.times(sf001), window_ms)
    got = correlation.window_join(spark, sf001, window_ms).toPandas()
    key = ["title_partition", "title_offset", "time_partition", "time_offset"]
    assert sorted(map(tuple, got[key].values.tolist())) == sorted(map(tuple, expected[key].values.tolist()))


def test_widening_only_adds_rows(spark, sf001):
    key = ["title_partition", "title_offset", "time_partition", "time_offset"]
    exact = correlation.window_join_exact(spark, sf001).select(*key)
    sec = correlation.window_join_7s(spark, sf001).select(*key)
    week = correlation.window_join_7d(spark, sf001).select(*key)
    assert exact.subtract(sec).count() == 0
    assert sec.subtract(week).count() == 0
    assert week.count() > sec.count() >= exact.count() > 0


def test_unmatched_and_sums_agree_with_pairs(spark, sf001):
    titles = feeds.titles(spark, sf001)
    pairs = correlation.window_join_7d(spark, sf001)
    sums = correlation.title_hours_sum_7d(spark, sf001)
    assert sums.count() == titles.count()
    assert sums.agg(F.sum("times")).first()[0] == pairs.count()
    lonely = correlation.unmatched_titles_7d(spark, sf001).count()
    assert lonely == sums.where("times = 0").count()
    outer = correlation.window_join_left_outer_7d(spark, sf001)
    assert outer.count() == pairs.count() + lonely


def test_hours_outer(spark, sf001):
    inner = correlation.window_join_hours(spark, sf001)
    outer = correlation.window_join_hours_outer(spark, sf001)
    lonely = outer.where("time_offset is null")
    assert lonely.where("sum_hours != 0").count() == 0
    assert outer.count() == inner.count() + lonely.count()
    assert inner.where("role is not null or is_manager is not null").count() == 0


def test_salted_heavy_keys_give_same_pairs(spark, sf001):
    from keytime.operators.interval_join import heavy_keys

    titles = feeds.titles(spark, sf001)
    times = feeds.times(spark, sf001)
    hot = heavy_keys(times, "title_id", min_share=0.01)
    assert hot.count() >= 1
    key = ["title_partition", "title_offset", "time_partition", "time_offset"]
    for window_ms in (0, correlation.SEVEN_DAYS_MS):
        plain = correlation.typed_pairs(titles, times, window_ms).select(*key).collect()
        salted = correlation.typed_pairs(titles, times, window_ms, hot=hot).select(*key).collect()
        assert sorted(plain) == sorted(salted)


def test_forced_salts_on_handmade_rows(spark):
    t, w = _frames(spark)
    hot = spark.createDataFrame([(1, 3), (3, 5)], "key long, salts int")
    assert _labels(correlation.typed_pairs(t, w, correlation.SEVEN_DAYS_MS, hot=hot)) == \
        ["Aa", "Ab", "Ba", "Bb", "Cc", "Dd", "Df"]
