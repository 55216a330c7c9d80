"""Points of interest and zone rectangles: parsing and quarantine.

A place location is ``x,y`` (two finite numbers, blanks allowed around
each); a zone rectangle is ``x1,y1,x2,y2``, two opposite corners in any
order.  The rectangle text is kept exactly as stored: it is the zone's
identity in the hot-zone results.  As for trips, each text is matched once
against its grammar and its numbers are read with one split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import BARE_POINT, RECTANGLE, is_blank, is_finite, nth_number, numbers


def parse_places(places: DataFrame) -> DataFrame:
    """Places with x, y and a validation reason (``valid`` when usable)."""
    loc = F.col("location")
    parts = numbers(loc, r"\s")
    staged = places.withColumns({"_m": loc.rlike(BARE_POINT), "x": nth_number(parts, 0), "y": nth_number(parts, 1)})
    reason = (
        F.when(is_blank(loc), "location_missing")
        .when(~F.col("_m"), "location_malformed")
        .when(~(is_finite(F.col("x")) & is_finite(F.col("y"))), "location_not_finite")
        .otherwise("valid")
    )
    return staged.withColumn("reason", reason).drop("_m")


def valid_places(places: DataFrame) -> DataFrame:
    """place_id, x, y, kind, name of every place with a usable location."""
    loc = F.col("location")
    parts = numbers(loc, r"\s")
    typed = places.where(loc.rlike(BARE_POINT)).select(
        "place_id", nth_number(parts, 0).alias("x"), nth_number(parts, 1).alias("y"), "kind", "name")
    return typed.where(is_finite(F.col("x")) & is_finite(F.col("y")))


def _corners(rect) -> dict:
    parts = numbers(rect, r"\s")
    v = [nth_number(parts, i) for i in range(4)]
    return {"_a": v[0], "_b": v[1], "_c": v[2], "_d": v[3]}


def _ordered(df: DataFrame) -> DataFrame:
    a, b, c, d = F.col("_a"), F.col("_b"), F.col("_c"), F.col("_d")
    return df.withColumns({
        "min_x": F.least(a, c), "min_y": F.least(b, d), "max_x": F.greatest(a, c), "max_y": F.greatest(b, d),
    })


def _finite_corners():
    return is_finite(F.col("_a")) & is_finite(F.col("_b")) & is_finite(F.col("_c")) & is_finite(F.col("_d"))


def parse_zones(zones: DataFrame) -> DataFrame:
    """Zones with ordered corners (min_x, min_y, max_x, max_y) and a reason."""
    rect = F.col("rectangle")
    staged = _ordered(zones.withColumns({"_m": rect.rlike(RECTANGLE), **_corners(rect)}))
    reason = (
        F.when(is_blank(rect), "rectangle_missing")
        .when(~F.col("_m"), "rectangle_malformed")
        .when(~_finite_corners(), "rectangle_not_finite")
        .otherwise("valid")
    )
    return staged.withColumn("reason", reason).drop("_m", "_a", "_b", "_c", "_d")


def valid_zones(zones: DataFrame) -> DataFrame:
    """zone_id, rectangle (as stored), min_x, min_y, max_x, max_y of usable zones."""
    rect = F.col("rectangle")
    typed = zones.where(rect.rlike(RECTANGLE)).withColumns(_corners(rect)).where(_finite_corners())
    return _ordered(typed).select("zone_id", "rectangle", "min_x", "min_y", "max_x", "max_y")
