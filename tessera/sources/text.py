"""Readers for the original text files behind the tables.

Every reader returns the columns of the table of that kind, so its result
can be written as ``<data_dir>/<table>.parquet`` and all jobs run on it.  The
files hold no row ids; ids are numbers given in reading order, unique but
not consecutive.  Fields that do not parse are null.  Text comes back as it
stands in the file, blanks included; only empty text becomes null.  Fields may
be quoted, with quotes inside doubled.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.ordering import global_positions
from tessera.sources.census import COLUMNS as CENSUS_COLUMNS
from tessera.sources.census import NUMERIC
from tessera.sources.emg import CHANNELS
from tessera.sources.geo import parse_places, valid_zones

#: Fields of a trip line, in order.
TRIP_FIELDS = (
    "vendor_id string, pickup_time string, dropoff_time string, passenger_count int, trip_distance double, "
    "pickup_point string, rate_code int, store_and_forward string, dropoff_point string, payment_type string, "
    "fare_amount double, surcharge double, mta_tax double, tip_amount double, tolls_amount double, total_amount double"
)


def _fields(spark: SparkSession, path: str, schema: str, separator: str) -> DataFrame:
    """Fields of headerless delimited files.

    Only files with a line break inside quotes are read in one piece each;
    such a file has lines with an odd number of quotes.  All others are split.
    """
    odd_quotes = F.regexp_count("value", F.lit('"')) % 2 == 1
    broken = spark.read.text(path).where(odd_quotes).select("_metadata.file_path").distinct()
    with_breaks = [r.file_path for r in broken.collect()]
    kinds = dict(field.split() for field in schema.split(", "))
    options = {"schema": ", ".join(f"{name} string" for name in kinds), "sep": separator, "header": False, "escape": '"'}
    rows = spark.read.csv(path, **options)
    if with_breaks:
        rows = rows.where(~F.col("_metadata.file_path").isin(with_breaks)).unionByName(spark.read.csv(with_breaks, multiLine=True, **options))
    typed = lambda name, kind: F.nullif(F.col(name), F.lit("")) if kind == "string" else F.col(name).try_cast(kind)
    return rows.select(*[typed(name, kind).alias(name) for name, kind in kinds.items()])


def _shapes(spark: SparkSession, path: str, geometry: str, id_col: str, with_ids: bool) -> DataFrame:
    rows = _fields(spark, path, f"{geometry} string, {id_col} bigint", "\t")
    return rows.select(F.col(id_col) if with_ids else F.monotonically_increasing_id().alias(id_col), geometry)


def read_places(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Points of headerless tab-separated files whose first field is ``x,y``; ``with_ids`` takes ids from the second."""
    return _shapes(spark, path, "location", "place_id", with_ids).select(
        "*", F.lit(None).cast("string").alias("kind"), F.lit(None).cast("string").alias("name"))


def read_zones(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Rectangles of headerless tab-separated files whose first field is ``x1,y1,x2,y2``; ids as in ``read_places``."""
    return _shapes(spark, path, "rectangle", "zone_id", with_ids)


def load_shapes(spark: SparkSession, points: str, rectangles: str) -> DataFrame:
    """Valid points and rectangles of two files with their extents.

    Columns: source (``points`` or ``rectangles``), id (the second field),
    geometry (as stored), min_x, min_y, max_x, max_y.
    """
    places = parse_places(read_places(spark, points, with_ids=True)).where("reason = 'valid'")
    zones = valid_zones(read_zones(spark, rectangles, with_ids=True))
    return places.select(
        F.lit("points").alias("source"), F.col("place_id").alias("id"), F.col("location").alias("geometry"),
        F.col("x").alias("min_x"), F.col("y").alias("min_y"), F.col("x").alias("max_x"), F.col("y").alias("max_y"),
    ).unionByName(zones.select(
        F.lit("rectangles").alias("source"), F.col("zone_id").alias("id"), F.col("rectangle").alias("geometry"),
        "min_x", "min_y", "max_x", "max_y"))


def read_trips(spark: SparkSession, path: str) -> DataFrame:
    """Taxi trips of a headerless file separated by semicolons; medallion and received_at are null."""
    return _fields(spark, path, TRIP_FIELDS, ";").select(
        F.monotonically_increasing_id().alias("trip_id"), "vendor_id", F.lit(None).cast("string").alias("medallion"),
        "pickup_time", "dropoff_time", "passenger_count", "trip_distance", "pickup_point", "dropoff_point", "rate_code",
        "store_and_forward", "payment_type", "fare_amount", "surcharge", "mta_tax", "tip_amount", "tolls_amount",
        "total_amount", F.lit(None).cast("timestamp_ntz").alias("received_at"))


def read_census(spark: SparkSession, path: str) -> DataFrame:
    """Persons of a headerless comma-separated census file."""
    kinds = {c: "bigint" if c == "fnlwgt" else "int" for c in NUMERIC}
    schema = ", ".join(f"{c} {kinds.get(c, 'string')}" for c in CENSUS_COLUMNS[1:])
    return _fields(spark, path, schema, ",").select(F.monotonically_increasing_id().alias("person_id"), "*")


def _numbered_lines(spark: SparkSession, folder: str, files: str, name: str, root: str) -> DataFrame:
    """Lines of all matching files below ``folder``: file (``root`` and its path there), line_no and fields.

    A large file is read in blocks by many tasks; lines are numbered within
    their block and continue from the blocks before it.
    """
    inside = urlsplit(folder).path.rstrip("/") + "/"
    path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    lines = spark.read.text(folder, recursiveFileLookup=True, pathGlobFilter=files).select(
        F.concat(F.lit(root + "/"), F.substring_index(path, inside, -1)).alias(name),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_id"),
        F.transform(F.split("value", ","), lambda part: part.try_cast("double").try_cast("bigint")).alias("_fields"))
    order = [F.col("_block"), F.col("_id")]
    return global_positions(lines, order, [(F.col("_block"), True)], partition_by=[name], name="line_no")


def read_recordings(spark: SparkSession, folder: str) -> DataFrame:
    """EMG samples of the files ``userNN/utensil/STAMP_EMG.txt``: a time stamp and eight channels per line."""
    lines = _numbered_lines(spark, folder, "*_EMG.txt", "recording_file", "sensor")
    return lines.select("recording_file", "line_no", F.get("_fields", 0).alias("ts"),
                        *[F.get("_fields", i).cast("int").alias(c) for i, c in enumerate(CHANNELS, start=1)])


def read_gesture_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Label lines of the files ``userNN/utensil/STAMP.txt``: first frame, last frame and tag."""
    lines = _numbered_lines(spark, folder, "*.txt", "label_file", "truth")
    return lines.select("label_file", F.get("_fields", 0).alias("start_frame"), F.get("_fields", 1).alias("stop_frame"),
                        F.get("_fields", 2).cast("int").alias("tag"))
