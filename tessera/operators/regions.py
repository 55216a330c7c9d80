"""Connected groups of grid cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import materialize


def touching_cells(cells: DataFrame, id_col: str, axes: tuple[str, ...] = ("x", "y", "z")) -> DataFrame:
    """Pairs (a, b) of cells that differ by at most 1 on every axis, both ways round.

    Each cell is sent to the places around it, where it meets the cell that lies there.
    """
    around = cells.select(F.col(id_col).alias("a"), *axes)
    for axis in axes:
        around = around.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    return around.join(cells.select(F.col(id_col).alias("b"), *axes), list(axes)).where("a != b").select("a", "b")


def connected_groups(nodes: DataFrame, links: DataFrame, id_col: str) -> DataFrame:
    """``id_col`` and ``group``, the smallest id that links (a, b), given both ways round, reach.

    In each pass a node and the head of its group turn to the smallest group
    next to them, and then to the head of that one, so whole groups join.
    """
    links = materialize(links)
    state = materialize(nodes.select(F.col(id_col).alias("node"), F.col(id_col).alias("group")))
    while True:
        ends = [state.select(F.col("node").alias(end), F.col("group").alias(f"group_{end}")) for end in ("a", "b")]
        told = links.join(ends[0], "a").join(ends[1], "b").select(F.explode(F.array("a", "group_a")).alias("node"), "group_b")
        heard = told.groupBy("node").agg(F.min("group_b").alias("heard"))
        nearer = state.join(heard, "node", "left").select("node", "group", F.least("group", "heard").alias("next"))
        further = nearer.select(F.col("node").alias("next"), F.col("next").alias("jump"))
        moved = materialize(nearer.join(further, "next").select("node", F.col("jump").alias("group"), (F.col("jump") != F.col("group")).alias("moved")))
        state = moved.select("node", "group")
        if moved.where("moved").isEmpty():
            return state.select(F.col("node").alias(id_col), "group")
