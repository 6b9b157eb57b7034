"""Helpers on DataFrames that several text operators share."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelcount.session import checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write the rows as Parquet in the shared checkpoint folder and read them back.

    This cuts the lineage: later steps read files that survive a lost
    executor.  Each call writes a new folder; the folders stay until the
    checkpoint folder is cleared after the job.  Spark deletes the shuffle files
    of earlier steps when their plans are collected, which is asked for here:
    on a driver with memory to spare they would pile up.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(df.schema).parquet(path)


def hash_range(order: str, buckets: int = 1024) -> Column:
    """Which of ``buckets`` equal ranges a 64-bit hash lies in."""
    return F.floor(F.col(order) / F.lit((1 << 63) // buckets * 2)).cast("long")


def running_total(df: DataFrame, group: str, order: str, amount: str, name: str,
                  part: Column) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over the group's rows before this one.

    Rows are taken by ``order``; ``part`` cuts that order into consecutive
    stretches.  A group of any size is spread over its stretches, and only
    the sums of the stretches are added up in one place per group.  The
    group column must not be NULL.
    """
    data = df.withColumn("_part", part)
    sums = data.groupBy(group, "_part").agg(F.sum(amount).alias("_sum"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1)
    sums = sums.select(group, "_part", F.coalesce(F.sum("_sum").over(before), F.lit(0))
                       .alias("_before"))
    inside = Window.partitionBy(group, "_part").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    local = data.withColumn("_inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return local.join(sums, [group, "_part"]).select(
        *df.columns, (F.col("_before") + F.col("_inside")).alias(name))


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Connected components of undirected links: rows ``(node, component_id)``.

    Alternating star contraction: every node points its neighbours at the
    smallest node it knows, until nothing changes.  The number of rounds
    grows with the logarithm of the longest path.  Groups of links are never
    gathered in one row.  Only nodes that have a link appear.
    """
    def signature(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
                     .first())

    def cut(df: DataFrame) -> DataFrame:
        checkpoint_dir(df.sparkSession)
        return df.checkpoint(eager=True)

    edges = cut(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = signature(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("_m"))
        large = (both.where(F.col("v") > F.col("u")).join(least, "u")
                 .select(F.col("v").alias("u"), F.least("u", "_m").alias("v")).distinct())
        least = large.groupBy("u").agg(F.min("v").alias("_m"))
        small = (large.join(least, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("_m").alias("v")),
                                           F.struct(F.col("v").alias("u"),
                                                    F.col("_m").alias("v")))).alias("_e"))
                 .select("_e.*").where(F.col("u") != F.col("v")).distinct())
        edges = cut(small)
        after = signature(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("u").alias("node"), F.col("v").alias("component_id"))
            .unionByName(edges.select(F.col("v").alias("node"), F.col("v").alias("component_id")))
            .distinct())


def sent_if_few(table: DataFrame, most: int = 1_000_000) -> DataFrame:
    """A stored table, marked to be sent to the rows it is joined with if it has at
    most ``most`` rows, so that those rows need not be shuffled."""
    return F.broadcast(table) if table.limit(most + 1).count() <= most else table


def rows_of(df: DataFrame, ids: DataFrame, key: str, most: int = 1_000_000) -> DataFrame:
    """The rows of ``df`` whose key is in the (stored) ``ids``."""
    return df.join(sent_if_few(ids.select(key).distinct(), most), key, "left_semi")
