"""Connected components of a link table by alternating star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from areastats.session import ensure_checkpoint_dir

#: Links that one task writes between two passes.
TASK_LINKS = 1_000_000


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): root is the smallest node it reaches.

    Each pass hangs neighbours on the smallest node around them, so long chains shrink
    geometrically and a node with very many links stays a set of two-column rows.
    Nodes must not be null; repeated links and links of a node to itself are harmless.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    tasks = spark.sparkContext.defaultParallelism
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high <> low")
    before = None
    while True:
        links = _hang_on_parents(_small_star(links).coalesce(tasks), tasks).coalesce(tasks).checkpoint()
        count, *mark = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if before == (count, mark):
            break
        before = count, mark
        # Few links need few tasks, and every task of a shuffle writes files of its own.
        tasks = max(spark.sparkContext.defaultParallelism, count // TASK_LINKS)
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)


def _small_star(links: DataFrame) -> DataFrame:
    """Hangs a node and its smaller neighbours on the smallest of them."""
    by_node = links.repartition("high").dropDuplicates(["high", "low"])
    least = by_node.withColumn("least", F.min("low").over(Window.partitionBy("high")))
    return least.select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low")).where("high <> low")


def _hang_on_parents(links: DataFrame, tasks: int) -> DataFrame:
    """Hangs every node on the smallest neighbour of what it hangs on."""
    parents = links.groupBy(F.col("high").alias("low")).agg(F.min("low").alias("parent"))
    moved = links.join(parents, "low", "left").select("high", F.coalesce("parent", "low").alias("low"))
    # A node's own smallest neighbour keeps it attached.
    own = parents.select(F.col("low").alias("high"), F.col("parent").alias("low"))
    return moved.coalesce(tasks).unionByName(own.coalesce(tasks)).distinct()


def stored(rows: DataFrame) -> DataFrame:
    """Checkpointed ``rows`` in no more partitions than their number calls for."""
    rows = rows.checkpoint()
    return rows.coalesce(max(rows.sparkSession.sparkContext.defaultParallelism, rows.count() // TASK_LINKS))
