"""Taxi trip records: validation, typed parsing and pickup points.

A trip row is usable when its pickup point is ``(longitude,latitude)`` with
two finite numbers and its pickup time is written exactly
``yyyy-MM-dd HH:mm:ss``.  The first rule a row fails names its reason, so a
quarantine can be audited.

Each text is tested once against its full grammar, and its numbers and
time are read once, whatever filters and columns build on them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import (
    PAREN_POINT,
    doubles,
    is_blank,
    is_finite,
    is_trip_time,
    trip_time_value,
    with_parsed,
)

#: Validation reasons in the order they are checked; the first that applies wins.
REASONS = ["point_missing", "point_malformed", "point_not_finite", "time_missing", "time_malformed", "valid"]


def parse_trips(trips: DataFrame) -> DataFrame:
    """All trip columns plus pickup_ts, pickup_x, pickup_y (null unless valid) and reason."""
    point, time = F.col("pickup_point"), F.col("pickup_time")
    staged = with_parsed(trips, _pm=point.rlike(PAREN_POINT), _xy=doubles(point), _tok=is_trip_time(time))
    x, y = F.get("_xy", 0), F.get("_xy", 1)
    finite = is_finite(x) & is_finite(y)
    reason = (
        F.when(is_blank(point), "point_missing")
        .when(~F.col("_pm"), "point_malformed")
        .when(~finite, "point_not_finite")
        .when(is_blank(time), "time_missing")
        .when(~F.col("_tok"), "time_malformed")
        .otherwise("valid")
    )
    ok = F.col("_pm") & finite & F.col("_tok")
    return staged.withColumns({
        "pickup_ts": F.when(ok, trip_time_value(time)),
        "pickup_x": F.when(ok, x),
        "pickup_y": F.when(ok, y),
        "reason": reason,
    }).drop("_pm", "_xy", "_tok")


def rejected_trips(trips: DataFrame) -> DataFrame:
    """The raw rows that fail validation, with the reason of the first rule they fail."""
    return parse_trips(trips).where(F.col("reason") != "valid").drop("pickup_ts", "pickup_x", "pickup_y")


def valid_trips(trips: DataFrame) -> DataFrame:
    """Trip rows that pass every rule, with typed pickup columns (repeats kept)."""
    point, time = F.col("pickup_point"), F.col("pickup_time")
    gated = trips.where(point.rlike(PAREN_POINT) & is_trip_time(time))
    typed = with_parsed(gated, pickup_ts=trip_time_value(time), _xy=doubles(point)).withColumns({
        "pickup_x": F.get("_xy", 0), "pickup_y": F.get("_xy", 1)}).drop("_xy")
    return typed.where(is_finite(F.col("pickup_x")) & is_finite(F.col("pickup_y")))


def pickup_points(trips: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(keep..., x, y) of every trip whose pickup point parses, time ignored; repeats kept."""
    point = F.col("pickup_point")
    parsed = with_parsed(trips.where(point.rlike(PAREN_POINT)), _xy=doubles(point))
    pts = parsed.select(*keep, F.get("_xy", 0).alias("x"), F.get("_xy", 1).alias("y"))
    return pts.where(is_finite(F.col("x")) & is_finite(F.col("y")))
