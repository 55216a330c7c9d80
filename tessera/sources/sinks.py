"""Writers: headerless CSV results, Parquet tables and quarantine tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame


def write_csv(df: DataFrame, path: str, order_by: Sequence[str | Column] = (), single_file: bool = False) -> None:
    """Write ``df`` as headerless CSV, overwriting ``path``.

    With ``single_file`` the rows go through one task: use it only for
    results whose size is bounded (top-k lists, one row per zone).  Fields
    holding the delimiter are quoted.
    """
    out = df
    if single_file:
        out = out.repartition(1)
        if order_by:
            out = out.sortWithinPartitions(*order_by)
    elif order_by:
        out = out.orderBy(*order_by)
    (out.write.mode("overwrite").option("header", "false")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))


def read_csv(spark, path: str, schema: str):
    """Read a headerless CSV written by ``write_csv``, values kept exactly."""
    return (spark.read.schema(schema).option("ignoreLeadingWhiteSpace", "false")
            .option("ignoreTrailingWhiteSpace", "false").csv(path))


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a Parquet table, overwriting ``path``."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def split_by_reason(parsed: DataFrame, reason_col: str = "reason", valid: str = "valid") -> tuple[DataFrame, DataFrame]:
    """Split rows tagged by a validation rule into (valid rows, rejected rows)."""
    good = parsed.where(parsed[reason_col] == valid).drop(reason_col)
    bad = parsed.where(parsed[reason_col] != valid)
    return good, bad
