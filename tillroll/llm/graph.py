"""Connected components of a link table, by repeated joins and minima."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.sources.tables import new_work_path

# A key is frequent when more than one row in this many has it. So no more keys than this can be frequent.
FREQUENT = 1_000


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a table in the shared work folder and read back, lineage cut."""
    spark = df.sparkSession
    path = new_work_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def work_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """``df`` written as a table in the shared work folder. The table is removed when the block ends."""
    spark = df.sparkSession
    path = new_work_path(spark, label)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def with_figures(rows: DataFrame, figures: DataFrame, keys: list[str], held_by: str, n: int) -> DataFrame:
    """Inner join of ``rows`` with ``figures``, a table with one row per key.

    The column ``held_by`` of ``figures`` says how many rows have the key, and
    ``n`` is the number of rows or more. Figures of frequent keys, at most
    ``FREQUENT``, are broadcast, so their rows stay in the tasks where they
    are; only the rest is shuffled. No task gets all rows of a frequent key.
    """
    is_frequent = F.col(held_by) * FREQUENT > n
    frequent = F.broadcast(figures.where(is_frequent))
    rest = rows.join(F.broadcast(figures.where(is_frequent).select(keys)), keys, "left_anti")
    return rows.join(frequent, keys).unionByName(rest.join(figures.where(~is_frequent), keys))


def _towards_minimum(links: DataFrame, n: int, label: str) -> DataFrame:
    """Link every node's larger neighbours, then its smaller ones, to its least neighbour, for ``n`` links."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"), F.count("*").alias("links"))
    larger = with_figures(both.where("b > a"), least, ["a"], "links", 2 * n)
    # Written, since the next step reads it several times over.
    larger = written(larger.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), label)
    least = larger.groupBy("a").agg(F.min("b").alias("least"), F.count("*").alias("links"))
    joined = with_figures(larger, least, ["a"], "links", 2 * n)
    return (
        joined.where("b != least")
        .select(F.col("b").alias("a"), F.col("least").alias("b"))
        .union(least.select("a", F.col("least").alias("b")))
        .distinct()
    )


def components(links: DataFrame, label: str = "components") -> DataFrame:
    """Components of the graph with links ``(a, b)`` of numbers: rows ``(node, component)``.

    ``component`` is the least node of the component. Nodes without a link
    to another node have no row. Each pass moves all links towards the least
    node they reach (large-star and small-star steps), writes the new links
    to the shared work folder, and stops when a pass changes nothing; the
    number of passes grows with the logarithm of the longest chain. Minima
    are combined before the shuffle and the links of a node with very many
    stay spread over the tasks, so a component may be of any size.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    mark = (F.count("*"), F.expr("bit_xor(xxhash64(a, b))"))
    links = written(links, label)
    seen = links.agg(*mark).first()
    while seen[0]:
        links = written(_towards_minimum(links, seen[0], label), label)
        now = links.agg(*mark).first()
        if now == seen:
            break
        seen = now
    nodes = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
