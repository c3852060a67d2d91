"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(links: DataFrame) -> DataFrame:
    """node and component, the least node that it is linked with over any number of links.

    ``links`` has columns a and b. Every round, a node takes the least label among its
    neighbours, then its label's label, so the number of rounds grows with the logarithm
    of the longest path. Labels are written once a round. Merge joins keep them on the
    executors, where a broadcast would pass them through the driver; only the answer to
    whether any label changed reaches it.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least")).select("node", F.least("node", "least").alias("component")).checkpoint()
    while True:
        near = both.join(labels.withColumnRenamed("node", "b").hint("merge"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        hooked = labels.join(near.hint("merge"), "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("up"))
        above = labels.select(F.col("node").alias("up"), F.col("component").alias("top"))
        moved = hooked.join(above.hint("merge"), "up").select("node", "before", F.least("up", "top").alias("component")).checkpoint()
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels
