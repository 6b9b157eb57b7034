"""Near-duplicate vectors: an exact range join within labels.

Vectors of one label are divided among pivots, each to its nearest one.  A
vector and a partner within distance ``r`` can lie in different cells only if
the vector is within ``r`` of the border between them, which follows from its
distances to both pivots; so every vector is also copied to the cells whose
border it is near.  Then each cell holds all partners of its own vectors and
is joined alone, in square tiles of bounded size.

Equal vectors are folded into one with a weight first.  A tile returns counts
and, instead of all links, one link from each vector to the first of its
connected group, so the output grows with the vectors and not with the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelcount.llm.tables import components, stored


def _units(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Unit vectors in double precision from a list column of one length."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def _in_cells(classes: DataFrame, pivots: dict[tuple, np.ndarray], reach: float) -> DataFrame:
    """Every vector in its own cell (``home``) and in those it can have partners in."""
    shared = classes.sparkSession.sparkContext.broadcast(pivots)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = np.array([f"{a}\0{b}" for a, b in zip(batch.column(0).to_pylist(),
                                                          batch.column(1).to_pylist())], object)
            rows, cells, homes = [], [], []
            for label in set(labels):
                own = np.flatnonzero(labels == label)
                points = shared.value.get(label)
                if points is None or len(points) < 2:
                    rows.append(own)
                    cells.append(np.zeros(len(own), np.int64))
                    homes.append(np.ones(len(own), dtype=bool))
                    continue
                units = _units(batch.column(4).take(pa.array(own)))
                square = np.maximum(2 - 2 * units @ points.T, 0)
                home = square.argmin(axis=1)
                between = np.sqrt(np.maximum(2 - 2 * points @ points.T, 0))[home]
                # Distance to the border of cell j is at least this far from its own side.
                far = square - square[np.arange(len(own)), home][:, None]
                near = far <= 2 * (reach + 1e-9) * between
                near[np.arange(len(own)), home] = True
                row, cell = np.nonzero(near)
                rows.append(own[row])
                cells.append(cell)
                homes.append(home[row] == cell)
            if rows:
                take = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).take(take) for c in range(5)),
                     pa.array(np.concatenate(cells).astype(np.int32)),
                     pa.array(np.concatenate(homes))],
                    ["label", "size", "node", "weight", "vector", "cell", "home"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in classes.schema.fields)
    return classes.mapInArrow(run, f"{fields}, cell int, home boolean")


def linked_in_tile(units: np.ndarray, others: np.ndarray, nodes: np.ndarray,
                   other_nodes: np.ndarray, weights: np.ndarray,
                   least: float) -> tuple[np.ndarray, np.ndarray]:
    """Per vector, the weight of its partners and the first node of its connected group."""
    close = units @ others.T >= least
    close &= nodes[:, None] != other_nodes[None, :]
    count = close @ weights.astype(np.float64)
    group = nodes.copy()
    rows, columns = np.flatnonzero(close.any(axis=1)), np.flatnonzero(close.any(axis=0))
    if len(rows):
        close = close[np.ix_(rows, columns)]
        mine, theirs = nodes[rows], other_nodes[columns]
        highest = np.iinfo(np.int64).max
        while True:
            new = np.minimum(mine, np.where(close, theirs[None, :], highest).min(axis=1))
            theirs = np.minimum(theirs, np.where(close, new[:, None], highest).min(axis=0))
            if (new == mine).all():
                break
            mine = new
        group[rows] = mine
    return count.astype(np.int64), group


def near_duplicate_vectors(vectors: DataFrame, id_col: str = "vec_id",
                           vector_col: str = "embedding", label_col: str = "label",
                           least_cosine: float = 0.93, cell: int = 4000,
                           tile: int = 2000) -> DataFrame:
    """Links between vectors of equal label with a cosine of at least ``least_cosine``.

    Returns one row per vector: ``id_col``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable by links) and ``kept``
    (true for that one).  Vectors that are NULL, empty, zero or hold NULL or
    non-finite components, and vectors without a label, have no links; nor
    have vectors of different lengths.  Ids must be unique whole numbers.
    """
    x = F.col("vector")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    picked = vectors.select(F.col(id_col).alias("_id"), F.col(label_col).cast("string")
                            .alias("label"), F.col(vector_col).alias("vector"))
    usable = (picked.where(F.col("label").isNotNull() & x.isNotNull() & ~bad
                           & F.exists(x, lambda v: v != 0))
              .withColumn("size", F.size("vector")))
    classes = stored(usable.groupBy("label", "size", "vector").agg(
        F.min("_id").alias("node"), F.count(F.lit(1)).alias("weight"))
        .select("label", "size", "node", "weight", "vector"), "vectors")

    # At most 4096 pivots in all; only labels that need several cells have any.
    room = max(cell, classes.count() // 4096 + 1)
    large = (classes.groupBy("label", "size").agg(F.count(F.lit(1)).alias("n"))
             .where(F.col("n") > room))
    chosen = (classes.join(large, ["label", "size"])
              .where(F.pmod(F.xxhash64("node"), F.lit(1 << 30)) < F.lit((1 << 30) / room))
              .select("label", "size", "vector").orderBy("label", "size", "vector").toArrow())
    pivots: dict[str, list] = {}
    for i, (label, size) in enumerate(zip(chosen.column(0).to_pylist(),
                                          chosen.column(1).to_pylist())):
        pivots.setdefault(f"{label}\0{size}", []).append(i)
    points = {key: _units(chosen.column(2).take(pa.array(rows))) for key, rows in pivots.items()}

    placed = stored(_in_cells(classes, points, float(np.sqrt(2 - 2 * least_cosine))), "cells")
    cells = placed.groupBy("label", "size", "cell").agg(
        F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("tiles"))
    tiled = placed.join(cells, ["label", "size", "cell"]).withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    columns = ["label", "size", "cell", "node", "weight", "vector"]
    asking = tiled.where("home").select(*columns, F.col("own").alias("row"),
                                        every.alias("column"), F.lit(True).alias("asks"))
    answering = tiled.select(*columns, every.alias("row"), F.col("own").alias("column"),
                             F.lit(False).alias("asks"))

    def join(table: pa.Table) -> pa.Table:
        asks = table.column("asks").to_numpy()
        units, nodes = _units(table.column("vector")), table.column("node").to_numpy()
        weights = table.column("weight").to_numpy()
        count, group = linked_in_tile(units[asks], units[~asks], nodes[asks], nodes[~asks],
                                      weights[~asks], least_cosine)
        return pa.table({"node": nodes[asks], "links": count, "group": group})

    found = stored(asking.unionByName(answering).groupBy("label", "size", "cell", "row", "column")
                   .applyInArrow(join, "node long, links long, group long"), "links")
    groups = components(found.where("node <> group"), "node", "group")
    links = found.groupBy("node").agg(F.sum("links").alias("_links"))
    labelled = (classes.join(links, "node", "left").join(groups, "node", "left")
                .select(F.col("label").alias("_l"), F.col("vector").alias("_v"),
                        (F.coalesce("_links", F.lit(0)) + F.col("weight") - 1).alias("_n"),
                        F.coalesce("component_id", "node").alias("_c")))
    out = picked.join(labelled, (F.col("label") == F.col("_l")) & (F.col("vector") == F.col("_v")),
                      "left")
    component = F.coalesce("_c", "_id")
    return out.select(F.col("_id").alias(id_col), F.coalesce("_n", F.lit(0)).cast("long")
                      .alias("n_links"), component.cast("long").alias("component_id"),
                      (component == F.col("_id")).alias("kept"))
