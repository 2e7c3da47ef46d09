"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keytime.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """For links (a, b), a row (node, class) for each node: the smallest node it is connected with.

    Every node takes the smallest label next to it, then its label's own label,
    so that even long chains close in few steps. Each step is written to the
    shared folder; nothing is gathered but the number of changes.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct()
    both = written(both, "links")
    labels = written(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("class")), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("class").alias("near"))
        step = labels.join(near, "node").select("node", F.col("class").alias("old"), F.least("class", "near").alias("class"))
        parents = labels.select(F.col("node").alias("class"), F.col("class").alias("up"))
        step = written(step.join(parents, "class").select("node", "old", F.least("class", "up").alias("class")), "labels")
        labels = step.drop("old")
        if step.where(F.col("old") != F.col("class")).isEmpty():
            return labels
