"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scratch import written


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest node that every linked node reaches: one row (``node``, ``root``) per node.

    ``links`` has columns ``a`` and ``b``.  In each round a node takes the smallest label among its
    neighbours' and then the label of that label, so long chains shrink by half.  Only labels move, and each
    round's labels are written to the shared scratch folder.
    """
    both = written(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "links")
    labels = written(
        both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("near")).select("node", F.least("node", "near").alias("root")), "labels"
    )
    while True:
        heard = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("root").alias("heard"))
        nearer = labels.join(heard, labels["node"] == heard["a"]).select("node", F.col("root").alias("old"), F.least("root", "heard").alias("near"))
        jump = labels.select(F.col("node").alias("via"), F.col("root").alias("beyond"))
        moved = written(
            nearer.join(jump, nearer["near"] == jump["via"], "left").select("node", "old", F.least("near", "beyond").alias("root")), "labels"
        )
        if moved.where("root != old").isEmpty():
            return moved.select("node", "root")
        labels = moved.select("node", "root")
