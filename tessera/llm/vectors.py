"""Exact cosine join of embeddings in epsilon grid order.

On unit vectors a least cosine is a greatest distance epsilon.  Projections on
the leading principal axes never lengthen a distance, so vectors whose grid
cells there lie two apart cannot link.  Vectors of each length have axes of
their own and link among themselves.  They are sorted by their cells,
the sequence is cut into blocks, and pairs of blocks are joined by halving
both again and again, leaving out halves that are provably too far apart.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import components
from tessera.session import materialize, read_table

MIN_COSINE = 0.95

#: Leading principal axes that the grid has.
AXES = 4

#: Vectors of a block, and of a part that is no longer halved.
BLOCK_ROWS = 2048
LEAF_ROWS = 256


def principal_axes(vectors: DataFrame, sizes: list[int]) -> dict[int, np.ndarray]:
    """For vectors of each length the ``AXES`` directions of largest variance, as columns.

    Only sums of products reach the driver.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {size: np.zeros((size + 1, size + 1)) for size in sizes}
        for batch in batches:
            for size, _, x in unit_rows(batch.column(0)):
                x = np.column_stack((x, np.ones(len(x))))
                totals[size] += x.T @ x
        for size, total in totals.items():
            if total[-1, -1]:
                yield pa.RecordBatch.from_arrays([pa.array(np.full(total.size, size)), pa.array(np.arange(total.size)), pa.array(total.ravel())], ["size", "cell", "v"])

    sums = {size: np.zeros((size + 1) ** 2) for size in sizes}
    parts = vectors.select("vector").mapInArrow(products, "size long, cell long, v double")
    for row in parts.groupBy("size", "cell").agg(F.sum("v").alias("v")).collect():
        sums[row["size"]][row.cell] = row.v
    axes = {}
    for size, flat in sums.items():
        total = flat.reshape(size + 1, size + 1)
        count = max(total[-1, -1], 1)
        mean = total[-1, :-1] / count
        axes[size] = np.zeros((size, AXES))
        axes[size][:, : min(size, AXES)] = np.linalg.eigh(total[:-1, :-1] / count - np.outer(mean, mean))[1][:, ::-1][:, :AXES]
    return axes


def unit_rows(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, row numbers, matrix of unit rows) for the vectors of each length."""
    sizes = column.value_lengths().to_numpy()
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        same = column if len(rows) == len(column) else column.take(pa.array(rows))
        values = same.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(rows), size)
        yield size, rows, values / np.linalg.norm(values, axis=1, keepdims=True)


def far(a: np.ndarray, b: np.ndarray, epsilon: float) -> bool:
    """Whether the boxes around two sets of projections are further apart than epsilon."""
    gap = np.maximum(0, np.maximum(a.min(0) - b.max(0), b.min(0) - a.max(0)))
    return float(gap @ gap) > epsilon * epsilon


def close_pairs(x: np.ndarray, y: np.ndarray, px: np.ndarray, py: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of all pairs of two sorted sequences with at least this cosine."""
    epsilon = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    todo = [(0, len(x), 0, len(y))]
    while todo:
        a, b, c, d = todo.pop()
        if a == b or c == d or far(px[a:b], py[c:d], epsilon):
            continue
        if max(b - a, d - c) <= LEAF_ROWS:
            i, j = np.nonzero(x[a:b] @ y[c:d].T >= cosine)
            yield i + a, j + c
        else:
            m, n = (a + b + 1) // 2, (c + d + 1) // 2
            todo += [(a, m, c, n), (a, m, n, d), (m, b, c, n), (m, b, n, d)]


def link_vectors(
    embeddings: DataFrame, cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Links and component of every vector.

    Returns one row per row of ``embeddings``: the id column, ``n_links`` (other
    vectors with at least this cosine) and ``component_id`` (smallest id that
    links reach).  Vectors that are null, zero or hold null or non-finite parts
    link with nothing, nor do vectors of different lengths or rows without an
    id.  Equal vectors are compared once and counted as often as they occur;
    rows that repeat id and vector count as one vector each time.
    """
    usable = F.col(vector_col).isNotNull() & F.forall(vector_col, lambda v: v.isNotNull() & (F.abs(v.cast("double")) < float("inf")))
    some = F.exists(vector_col, lambda v: v != 0)
    valid = embeddings.where(F.col(id_col).isNotNull() & usable & some).select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector"))
    keyed = valid.withColumn("same", F.xxhash64("vector"))
    classes = materialize(
        keyed.groupBy("same").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")).withColumn("size", F.size("vector"))
    )
    sizes = [r["size"] for r in classes.groupBy("size").count().where("count > 1").collect()]
    comparable = classes.where(F.col("size").isin(sizes))
    axes = principal_axes(comparable, sizes)
    epsilon = math.sqrt(max(0.0, 2 - 2 * cosine)) + 1e-9
    cells = [f"c{k}" for k in range(AXES)]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grid = np.zeros((len(batch), AXES), np.int32)
            for size, rows, x in unit_rows(batch.column(3)):
                grid[rows] = np.floor(x @ axes[size] / epsilon)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, grid.T)], [*batch.schema.names, *cells])

    kind = classes.schema["vector"].dataType.simpleString()
    placed = comparable.select("id", "copies", "size", "vector").mapInArrow(place, f"id long, copies long, size int, vector {kind}, " + ", ".join(f"{c} int" for c in cells))
    # The stored order fixes the blocks: rows of one partition are numbered one after the other.
    ordered = placed.repartitionByRange("size", *cells, "id").sortWithinPartitions("size", *cells, "id").withColumn("at", F.monotonically_increasing_id())
    blocked = materialize(ordered.withColumn("block", F.floor(F.col("at") / BLOCK_ROWS)))
    boxes = blocked.groupBy("size", "block").agg(*(f(c).alias(f"{c}_{n}") for c in cells for f, n in ((F.min, "low"), (F.max, "high"))))
    reach = boxes.withColumn("cell", F.explode(F.sequence(F.col("c0_low") - 1, F.col("c0_high") + 1)))
    own = boxes.withColumn("cell", F.explode(F.sequence("c0_low", "c0_high")))
    a, b = reach.alias("a"), own.alias("b")
    near = [(F.col(f"a.{c}_low") <= F.col(f"b.{c}_high") + 1) & (F.col(f"b.{c}_low") <= F.col(f"a.{c}_high") + 1) for c in cells]
    condition = (F.col("a.size") == F.col("b.size")) & (F.col("a.cell") == F.col("b.cell")) & (F.col("a.block") <= F.col("b.block"))
    for test in near:
        condition &= test
    pairs = a.join(b, condition).select("a.size", F.col("a.block").alias("low"), F.col("b.block").alias("high")).distinct()
    sides = pairs.select("size", "low", "high", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("at", ignore_index=True)
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        x = np.stack(group["vector"].to_numpy()).astype(np.float64)
        x /= np.linalg.norm(x, axis=1, keepdims=True)
        p = x @ axes[x.shape[1]]
        left = np.flatnonzero(group["block"] == group["low"])
        right = np.flatnonzero(group["block"] == group["high"])
        links, top = np.zeros(len(ids), np.int64), ids.copy()
        found: list[tuple[np.ndarray, np.ndarray]] = []
        for i, j in close_pairs(x[left], x[right], p[left], p[right], cosine):
            i, j = left[i], right[j]
            different = i != j
            i, j = i[different], j[different]
            np.add.at(links, i, copies[j])
            if left[0] != right[0]:
                np.add.at(links, j, copies[i])
            found.append((i, j))
        while found:  # the smallest id spreads until nothing changes
            before = top.copy()
            for i, j in found:
                least = np.minimum(top[i], top[j])
                np.minimum.at(top, i, least)
                np.minimum.at(top, j, least)
            if (before == top).all():
                break
        some = links > 0
        return pd.DataFrame({"id": ids[some], "links": links[some], "top": top[some]})

    members = blocked.select("size", "id", "copies", "vector", "block", "at").join(sides, ["size", "block"])
    joined = materialize(members.groupBy("size", "low", "high").applyInPandas(join, "id long, links long, top long"))
    reached = components(joined.select(F.col("id").alias("a"), F.col("top").alias("b")))
    counts = joined.groupBy("id").agg(F.sum("links").alias("links"))
    per_class = (
        classes.select("same", "id", "copies")
        .join(counts, "id", "left")
        .join(reached, F.col("id") == F.col("node"), "left")
        .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "id").alias("top"))
    )
    linked = keyed.join(per_class, "same").groupBy("id").agg(F.max("links").alias("links"), F.min("top").alias("top"))
    return embeddings.select(F.col(id_col)).join(linked, F.col(id_col) == F.col("id"), "left").select(
        id_col, F.coalesce("links", F.lit(0)).alias("n_links"), F.coalesce("top", F.col(id_col)).alias("component_id")
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate embeddings: links, component, and the one vector of each component to keep."""
    found = link_vectors(read_table(spark, data_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))
