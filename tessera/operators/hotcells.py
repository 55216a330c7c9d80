"""Space-time cells of pickups and the Getis-Ord Gi* hot-spot score.

The cell table is bounded by the grid (at most N rows whatever the number of
trips), so everything after the per-cell count is cheap.  The count itself
is a groupBy with map-side partial aggregation: a cell holding a third of
all trips is collapsed inside each map task before the shuffle.

Neighbourhood sums are a scatter-and-aggregate: every occupied cell sends
its count to the 27 cells around it and a groupBy on the target adds them
up.  There is no theta join and no nested loop.  The count table is
checkpointed once; the global moments enter the score as a scalar subquery
over it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


@dataclass(frozen=True)
class CellGrid:
    """A dense 3-D grid of cells: inclusive integer bounds on each axis.

    ``step`` is the cell side in degrees; ``time_axis`` is ``day_of_month``
    (months fold together) or ``day_of_year``.
    """

    x_lo: int = -7450
    x_hi: int = -7370
    y_lo: int = 4050
    y_hi: int = 4090
    z_lo: int = 1
    z_hi: int = 31
    step: float = 0.01
    time_axis: str = "day_of_month"

    @property
    def n_cells(self) -> int:
        return (self.x_hi - self.x_lo + 1) * (self.y_hi - self.y_lo + 1) * (self.z_hi - self.z_lo + 1)

    def contains(self, x: Column, y: Column, z: Column) -> Column:
        return x.between(self.x_lo, self.x_hi) & y.between(self.y_lo, self.y_hi) & z.between(self.z_lo, self.z_hi)


#: The study grid of the hot-cell job: 81 x 41 x 31 = 102,951 cells.
MONTH_GRID = CellGrid()
#: The same area with day of year as the time axis: 81 x 41 x 366 cells.
YEAR_GRID = CellGrid(z_hi=366, time_axis="day_of_year")


def _time_index(ts: Column, grid: CellGrid) -> Column:
    if grid.time_axis == "day_of_month":
        return F.dayofmonth(ts)
    if grid.time_axis == "day_of_year":
        return F.dayofyear(ts)
    raise ValueError(f"unknown time axis {grid.time_axis!r}")


def assign_cells(points: DataFrame, grid: CellGrid = MONTH_GRID, x: str = "pickup_x", y: str = "pickup_y",
                 ts: str = "pickup_ts", keep: tuple[str, ...] = ()) -> DataFrame:
    """Cell (x, y, z) of every point inside the grid; other points are dropped.

    x = floor(longitude / step) by double division, so latitude 40.51 falls in
    cell 4050.  The bounds are tested on the quotient before the cast, which
    keeps far-away points from overflowing the integer index.
    """
    qx = F.col(x) / F.lit(float(grid.step))
    qy = F.col(y) / F.lit(float(grid.step))
    z = _time_index(F.col(ts), grid)
    inside = (
        (qx >= grid.x_lo) & (qx < grid.x_hi + 1)
        & (qy >= grid.y_lo) & (qy < grid.y_hi + 1)
        & z.between(grid.z_lo, grid.z_hi)
    )
    return points.where(inside).select(
        *keep,
        F.floor(qx).cast("int").alias("x"),
        F.floor(qy).cast("int").alias("y"),
        z.cast("int").alias("z"),
    )


def cell_counts(cells: DataFrame) -> DataFrame:
    """Number of points per occupied cell: (x, y, z, n)."""
    return cells.groupBy("x", "y", "z").agg(F.count(F.lit(1)).alias("n"))


def grid_moments(counts: DataFrame, grid: CellGrid = MONTH_GRID, by: tuple[str, ...] = ()) -> DataFrame:
    """One row (or one per ``by`` group): occupied, total, sum_sq, mean and sd over all N grid cells.

    Empty cells count as zeros.  The sum of squares is added as a decimal so
    it cannot overflow; sd is the population form, clamped at 0.
    """
    n_cells = float(grid.n_cells)
    sums = counts.groupBy(*by).agg(
        F.count(F.lit(1)).alias("occupied"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(F.sum(F.col("n").cast("decimal(38,0)") * F.col("n")), F.lit(0)).alias("sum_sq"),
    )
    mean = F.col("total") / F.lit(n_cells)
    var = F.col("sum_sq").cast("double") / F.lit(n_cells) - mean * mean
    return sums.select(
        *by,
        "occupied",
        "total",
        F.col("sum_sq").cast("bigint").alias("sum_sq"),
        mean.alias("mean"),
        F.sqrt(F.greatest(var, F.lit(0.0))).alias("sd"),
    )


_OFFSETS = [(dx, dy, dz) for dx in (-1, 0, 1) for dy in (-1, 0, 1) for dz in (-1, 0, 1)]


def _extent(c: Column, lo: int, hi: int) -> Column:
    return F.least(c + 1, F.lit(hi)) - F.greatest(c - 1, F.lit(lo)) + 1


def neighbourhood_size(grid: CellGrid = MONTH_GRID) -> Column:
    """In-grid cells of the 3x3x3 block around cell (x, y, z), the cell included."""
    return (_extent(F.col("x"), grid.x_lo, grid.x_hi) * _extent(F.col("y"), grid.y_lo, grid.y_hi)
            * _extent(F.col("z"), grid.z_lo, grid.z_hi)).cast("int")


def neighbour_sums(counts: DataFrame, grid: CellGrid = MONTH_GRID, by: tuple[str, ...] = (),
                   empty_cells: bool = False) -> DataFrame:
    """Per occupied cell: x, y, z, n, w (in-grid neighbourhood size), occupied and total.

    The neighbourhood is the 3x3x3 block around a cell, the cell included.
    Cells that differ in a ``by`` column, such as the month, are never
    neighbours.  ``empty_cells`` also returns cells without points (n null)
    that have an occupied neighbour.
    """
    offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"), F.lit(dz).alias("dz"))
                        for dx, dy, dz in _OFFSETS])
    spread = counts.select(*by, "x", "y", "z", "n", F.inline(offsets)).select(
        *by,
        (F.col("x") + F.col("dx")).alias("x"),
        (F.col("y") + F.col("dy")).alias("y"),
        (F.col("z") + F.col("dz")).alias("z"),
        "n",
        ((F.col("dx") == 0) & (F.col("dy") == 0) & (F.col("dz") == 0)).alias("is_self"),
    )
    summed = (
        spread.where(grid.contains(F.col("x"), F.col("y"), F.col("z")))
        .groupBy(*by, "x", "y", "z")
        .agg(
            F.sum(F.when(F.col("is_self"), F.col("n"))).alias("n"),
            F.count(F.lit(1)).cast("int").alias("occupied"),
            F.sum("n").alias("total"),
        )
    )
    if not empty_cells:
        summed = summed.where(F.col("n").isNotNull())
    return summed.select(*by, "x", "y", "z", "n", neighbourhood_size(grid).alias("w"), "occupied", "total")


def gi_score(total: Column, w: Column, mean: Column, sd: Column, grid: CellGrid = MONTH_GRID) -> Column:
    """(total - mean*w) / (sd * sqrt((N*w - w^2) / (N - 1))), null when the denominator is 0."""
    n_cells, w = float(grid.n_cells), w.cast("double")
    den = sd * F.sqrt((F.lit(n_cells) * w - w * w) / F.lit(n_cells - 1.0))
    return F.when(den > 0, (total - mean * w) / den)


def gi_scores(counts: DataFrame, grid: CellGrid = MONTH_GRID) -> DataFrame:
    """Getis-Ord Gi* of every occupied cell: x, y, z, n, w, t and score.

    score = (t - mean*w) / (sd * sqrt((N*w - w^2) / (N - 1))), null when the
    denominator is 0 (all cells equal, or a neighbourhood as large as the grid).
    """
    # The count table has at most N rows whatever the input size; checkpoint it
    # so the moments and the neighbourhood sums read it instead of re-scanning trips.
    counts = materialize(counts)
    moments = grid_moments(counts, grid).select(F.struct("mean", "sd").alias("m")).scalar()
    mean, sd = moments.getField("mean"), moments.getField("sd")
    score = gi_score(F.col("total"), F.col("w"), mean, sd, grid)
    return neighbour_sums(counts, grid).select(
        "x", "y", "z", "n", "w", F.col("total").alias("t"), score.alias("score")
    )


def hot_order() -> list[Column]:
    """Order of the hot-cell ranking: score desc, then x desc, y asc, z desc."""
    return [F.col("score").desc_nulls_last(), F.col("x").desc(), F.col("y").asc(), F.col("z").desc()]


def top_cells(scores: DataFrame, k: int = 50) -> DataFrame:
    """The k best cells with rank 1..k: rank, x, y, z, score.

    Planned as a TakeOrderedAndProject: each partition keeps its own top k,
    so only k rows per partition reach the final single task.
    """
    top = scores.orderBy(*hot_order()).limit(k)
    rank = F.row_number().over(Window.orderBy(*hot_order()))
    return top.select(rank.cast("int").alias("rank"), "x", "y", "z", "score")
