"""Wristband EMG recordings and gesture label files.

Subject, utensil and recording stamp come from the file path:
``sensor/userNN/UTENSIL/STAMP_EMG.txt`` for recordings and
``truth/userNN/UTENSIL/STAMP.txt`` for labels.  Per subject and utensil only
the file whose name sorts first is used, and a line delivered twice counts
once.  Video frames (30 per second) become sample positions (100 per
second) by round(frame * 100 / 30), half to even.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


CHANNELS = [f"emg{i}" for i in range(1, 9)]
RECORDING_PATH = r"^sensor/user([0-9]+)/(fork|spoon)/([^/]+)_EMG\.txt$"
LABEL_PATH = r"^truth/user([0-9]+)/(fork|spoon)/([^/]+)\.txt$"
#: Sensor samples per second and video frames per second.
SAMPLE_RATE, FRAME_RATE = 100, 30


def _path_parts(path: Column, pattern: str) -> dict[str, Column]:
    ok = path.rlike(pattern)
    return {
        "subject": F.when(ok, F.regexp_extract(path, pattern, 1).try_cast("int")),
        "utensil": F.when(ok, F.regexp_extract(path, pattern, 2)),
        "recording": F.when(ok, F.regexp_extract(path, pattern, 3)),
    }


def with_recording_keys(emg: DataFrame) -> DataFrame:
    return emg.withColumns(_path_parts(F.col("recording_file"), RECORDING_PATH))


def with_label_keys(labels: DataFrame) -> DataFrame:
    return labels.withColumns(_path_parts(F.col("label_file"), LABEL_PATH))


def first_files(df: DataFrame, file_col: str) -> DataFrame:
    """Rows of the file whose name sorts first within each (subject, utensil)."""
    keyed = df.where(F.col("subject").isNotNull())
    firsts = keyed.groupBy("subject", "utensil").agg(F.min(file_col).alias(file_col)).select(file_col)
    return keyed.join(firsts, file_col, "left_semi")


def first_recordings(emg: DataFrame) -> DataFrame:
    """The recording file whose name sorts first per (subject, utensil), with its first and last line number.

    A small table: subject, utensil, recording_file, recording, first_line, last_line.
    """
    files = with_recording_keys(emg.groupBy("recording_file").agg(
        F.min("line_no").alias("first_line"), F.max("line_no").alias("last_line")))
    first = F.min(F.struct("recording_file", "recording", "first_line", "last_line"))
    return files.where(F.col("subject").isNotNull()).groupBy("subject", "utensil").agg(first.alias("_file")).select(
        "subject", "utensil", "_file.*")


def recording_samples(emg: DataFrame, recordings: DataFrame | None = None) -> DataFrame:
    """One row per line of the first recording per (subject, utensil).

    ``recordings`` is a part of ``first_recordings`` if not all are wanted.
    Lines of other files are left out before repeated lines are dropped.
    Columns: subject, utensil, recording, sample_idx (the line number), ts,
    emg1..emg8 (nulls kept).
    """
    files = first_recordings(emg) if recordings is None else recordings
    lines = emg.join(files.drop("first_line", "last_line"), "recording_file").dropDuplicates(["recording_file", "line_no"])
    return lines.select("subject", "utensil", "recording", F.col("line_no").alias("sample_idx"), "ts", *CHANNELS)


def frames_to_samples(frame: Column, sample_rate: int = SAMPLE_RATE, frame_rate: int = FRAME_RATE) -> Column:
    """Sample position of a video frame, rounded half to even."""
    return F.bround(frame * F.lit(sample_rate) / F.lit(float(frame_rate)), 0).cast("bigint")


def label_intervals(labels: DataFrame) -> DataFrame:
    """Intervals of every label line with both frames: subject, utensil, recording, frames and samples."""
    return with_label_keys(labels).where(
        F.col("subject").isNotNull() & F.col("start_frame").isNotNull() & F.col("stop_frame").isNotNull()
    ).select("subject", "utensil", "recording", "start_frame", "stop_frame",
             frames_to_samples(F.col("start_frame")).alias("start_sample"),
             frames_to_samples(F.col("stop_frame")).alias("stop_sample"))


def first_file_intervals(labels: DataFrame) -> DataFrame:
    """Intervals of the first label file per (subject, utensil), null frames left out."""
    keyed = first_files(with_label_keys(labels), "label_file")
    return label_intervals(keyed.drop("subject", "utensil", "recording"))
