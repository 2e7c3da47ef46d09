"""Chunked ordered scans equal plain whole-group windows, whatever the chunk size."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from keytime.operators.sequence import previous_row, running_count, running_max_before


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = [(g, o, rnd.randint(0, 50), rnd.random() < 0.3) for g in ("x", "y", "z") for o in range(0, 300, rnd.choice([1, 1, 2]))]
    data += [("x", 1000, None, False)]  # a null value, made up for the test
    return spark.createDataFrame(data, "g string, o long, v long, flag boolean")


@pytest.mark.parametrize("size", [1, 7, 64, 10_000])
def test_running_max_before(spark, rows, size):
    chunk = F.floor(F.col("o") / size)
    got = running_max_before(rows, ["g"], ["o"], "v", chunk, "m").select("g", "o", "m")
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, -1)
    exp = rows.withColumn("m", F.max("v").over(w)).select("g", "o", "m")
    assert sorted(got.collect()) == sorted(exp.collect())


@pytest.mark.parametrize("size", [1, 7, 64, 10_000])
def test_previous_row(spark, rows, size):
    chunk = F.floor(F.col("o") / size)
    got = previous_row(rows, ["g"], ["o"], ["o", "v"], chunk).select("g", "o", "previous_o", "previous_v", "previous_exists")
    w = Window.partitionBy("g").orderBy("o")
    exp = rows.select("g", "o", F.lag("o").over(w).alias("previous_o"), F.lag("v").over(w).alias("previous_v"),
                      F.lag("o").over(w).isNotNull().alias("previous_exists"))
    assert sorted(got.collect()) == sorted(exp.collect())


@pytest.mark.parametrize("size", [1, 7, 64, 10_000])
def test_running_count(spark, rows, size):
    chunk = F.floor(F.col("o") / size)
    got = running_count(rows, ["g"], ["o"], "flag", chunk, "n").select("g", "o", "n")
    w = Window.partitionBy("g").orderBy("o").rowsBetween(Window.unboundedPreceding, 0)
    exp = rows.select("g", "o", F.sum(F.col("flag").cast("long")).over(w).alias("n"))
    assert sorted(got.collect()) == sorted(exp.collect())
