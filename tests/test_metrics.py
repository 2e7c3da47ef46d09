"""Sketch dashboards within their stated error of exact answers."""

from pyspark.sql import functions as F

from keytime.plans import correlation


def test_busy_keys_ranked(spark, sf001):
    busy = correlation.busy_join_keys(spark, sf001).orderBy("rank").collect()
    pairs = correlation.window_join_7d(spark, sf001).groupBy("id").count().orderBy(F.desc("count"), "id").limit(20).collect()
    assert [(r["id"], r["pairs"]) for r in busy] == [(r["id"], r["count"]) for r in pairs]
