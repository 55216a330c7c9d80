"""Eating recognition in a study with several people: unseen users, unlabelled recordings, useful features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.bayes import nb_fit, nb_fit_without_own, nb_predict
from tessera.operators.blocks import block_features, feature_names
from tessera.operators.intervals import interval_join, merged_intervals
from tessera.operators.profiling import melt
from tessera.plans.activity import EMG_BLOCK_FEATURES_SQL, emg_block_features
from tessera.session import materialize, read_table
from tessera.sources.emg import CHANNELS, frames_to_samples, with_label_keys, with_recording_keys

TABLES = ("study_samples", "study_gestures")

#: Groups of people that are left out in turn.
GROUPS = 5

#: Smallest variance of a feature on the logarithmic scale.
VARIANCE_FLOOR = 1e-3

#: Two feature values count as equal if they agree in about this many digits.
EQUAL_DIGITS = 9


def _study_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(emg_block_features(spark, data_dir, TABLES))


def on_log_scale(blocks: DataFrame) -> DataFrame:
    """Block features on a logarithmic scale that keeps their sign: people differ in signal strength by factors."""
    return blocks.withColumns({f: F.signum(f) * F.log1p(F.abs(f)) for f in feature_names()})


def _ratio(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole).otherwise(F.lit(0.0))


def emg_user_independent_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of eating recognition for people whom the classifier has never seen.

    People are dealt into five groups, and the blocks of each group are
    classified by a naive Bayes model of all other groups.  One row per person
    and one for all (subject null): n, n_eating, accuracy, and precision,
    recall and F1 of eating.  With a single person there are no rows.
    """
    blocks = on_log_scale(_study_blocks(spark, data_dir))
    people = blocks.select("subject").distinct()
    n_groups = min(GROUPS, people.count())
    if n_groups < 2:
        n_groups, blocks = 1, blocks.limit(0)
    dealt = people.withColumn("group", ((F.row_number().over(Window.orderBy("subject")) - 1) % n_groups).cast("int"))
    grouped = blocks.join(dealt, "subject")
    models = nb_fit_without_own(grouped, feature_names(), "group", n_groups, variance_floor=VARIANCE_FLOOR)
    scored = nb_predict(grouped, models, feature_names(), group_by=["group"], skip_nulls=True)
    eating, found = F.col("label") == 1, F.coalesce(F.col("prediction"), F.lit(0)) == 1
    counts = scored.rollup("subject").agg(
        F.count("*").alias("n"), F.count_if(eating).alias("n_eating"), F.count_if(found).alias("_found"),
        F.count_if(eating & found).alias("_both"), F.count_if(eating == found).alias("_right"))
    precision, recall = _ratio(F.col("_both"), F.col("_found")), _ratio(F.col("_both"), F.col("n_eating"))
    return counts.where("n > 0").select(
        "subject", "n", "n_eating", (F.col("_right") / F.col("n")).alias("accuracy"), precision.alias("precision"),
        recall.alias("recall"), _ratio(2 * precision * recall, precision + recall).alias("f1_score"))


def eating_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each block of 200 lines of any recording was eating, with the share known from labels.

    All recordings count, also those without labels.  ``eating_share`` is the
    share of lines inside gesture intervals, overlapping ones counted once,
    and null without a label file.  A naive Bayes model learns from the blocks
    with labels; those at least half covered are eating.
    """
    lines = read_table(spark, data_dir, TABLES[0]).dropDuplicates(["recording_file", "line_no"])
    labels = with_label_keys(read_table(spark, data_dir, TABLES[1])).where("subject is not null")
    keys = ["subject", "utensil", "recording"]
    files = with_recording_keys(read_table(spark, data_dir, TABLES[0]).select("recording_file").distinct())
    labelled = materialize(files.join(labels.select(*keys).distinct().withColumn("labelled", F.lit(True)), keys, "left").select(
        "recording_file", *keys, F.coalesce("labelled", F.lit(False)).alias("labelled")))
    spans = labels.select(*keys, frames_to_samples(F.col("start_frame")).alias("start_sample"), frames_to_samples(F.col("stop_frame")).alias("stop_sample"))
    intervals = merged_intervals(labelled.join(spans, keys).select("recording_file", "start_sample", "stop_sample"), ["recording_file"])
    marked = materialize(interval_join(lines, materialize(intervals), ["recording_file"], pos="line_no", how="left"))
    blocks = block_features(marked, ["recording_file"], CHANNELS, "line_no", "ts",
                            more=[F.count("*").alias("n"), F.avg(F.col("matched").cast("double")).alias("_share")])
    known = blocks.join(labelled, "recording_file").withColumn("eating_share", F.when(F.col("labelled"), F.col("_share")))
    rows = materialize(on_log_scale(known).withColumn("label", (F.col("eating_share") >= 0.5).cast("int")))
    model = nb_fit(rows.where("labelled"), feature_names(), variance_floor=VARIANCE_FLOOR)
    scored = nb_predict(rows, model, feature_names(), skip_nulls=True)
    return scored.select("recording_file", "block", "n", "eating_share", F.coalesce("prediction", F.lit(0)).cast("int").alias("eating"))


def class_separation(blocks: DataFrame, features: list[str]) -> DataFrame:
    """How often a row of label 1 has the higher value of a feature than one of label 0.

    All pairs count, ties half, without forming pairs: values are counted,
    and running sums over the ordered values give the rows below each.  The
    sums go over value ranges first, so that no feature is sorted in one task.
    """
    same = F.format_string(f"%.{EQUAL_DIGITS}e", "value").cast("double")
    long = melt(blocks, features, keep=["label"], value_type="double").where("value is not null").select("label", F.col("column").alias("feature"), same.alias("value"))
    both = [F.count_if(F.col("label") == 1).alias("ones"), F.count_if(F.col("label") == 0).alias("zeros")]
    counted = long.groupBy("feature", "value").agg(*both).withColumn("range", F.floor(F.signum("value") * F.sqrt(F.abs("value")) * 16))
    ranges = counted.groupBy("feature", "range").agg(F.sum("zeros").alias("in_range"))
    before = lambda keys, by: Window.partitionBy(*keys).orderBy(by).rowsBetween(Window.unboundedPreceding, -1)
    lower = ranges.select("feature", "range", F.coalesce(F.sum("in_range").over(before(["feature"], "range")), F.lit(0)).alias("lower"))
    inside = F.coalesce(F.sum("zeros").over(before(["feature", "range"], "value")), F.lit(0))
    placed = counted.withColumn("inside", inside).join(lower, ["feature", "range"])
    wins = F.sum(F.col("ones") * (F.col("lower") + F.col("inside") + F.col("zeros") / 2))
    sums = placed.groupBy("feature").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"), wins.alias("wins"))
    every = blocks.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    auc = F.try_divide("wins", F.col("ones").cast("double") * F.col("zeros"))
    return every.join(sums, "feature", "left").select(
        "feature", F.coalesce("ones", F.lit(0)).alias("n_ones"), F.coalesce("zeros", F.lit(0)).alias("n_zeros"), auc.alias("auc"))


def emg_feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each of the 40 block features tells eating from other activity: feature, n_eating, n_other, auc, separation."""
    found = class_separation(_study_blocks(spark, data_dir), feature_names())
    # A feature that is lower while eating separates just as well.
    separation = F.when(F.col("auc").isNotNull(), F.greatest(F.col("auc"), 1 - F.col("auc")))
    return found.select("feature", F.col("n_ones").alias("n_eating"), F.col("n_zeros").alias("n_other"), "auc", separation.alias("separation"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB): all pairs, and every line against every interval.

_BLOCKS_SQL = EMG_BLOCK_FEATURES_SQL.replace("emg_samples", TABLES[0]).replace("gesture_intervals", TABLES[1])

EMG_FEATURE_SEPARATION_SQL = f"""
WITH blocks AS ({_BLOCKS_SQL}),
long AS (UNPIVOT (SELECT label, {", ".join(feature_names())} FROM blocks) ON {", ".join(feature_names())} INTO NAME feature VALUE v),
pairs AS (
  SELECT a.feature, avg(CASE WHEN abs(a.v - b.v) <= 1e-9 * greatest(abs(a.v), abs(b.v)) THEN 0.5 WHEN a.v > b.v THEN 1 ELSE 0 END) AS auc
  FROM long a JOIN long b ON a.feature = b.feature AND a.label = 1 AND b.label = 0 GROUP BY a.feature),
sizes AS (SELECT feature, count(*) FILTER (WHERE label = 1) AS n_eating, count(*) FILTER (WHERE label = 0) AS n_other FROM long GROUP BY feature)
SELECT f.feature, coalesce(n_eating, 0) AS n_eating, coalesce(n_other, 0) AS n_other, auc, greatest(auc, 1 - auc) AS separation
FROM (SELECT unnest({feature_names()}) AS feature) f LEFT JOIN sizes USING (feature) LEFT JOIN pairs USING (feature)"""

#: Blocks of ``eating_detection`` with their known share of eating; predictions are open.
EATING_SHARES_SQL = r"""
WITH lines AS (
  SELECT *, (row_number() OVER (PARTITION BY recording_file ORDER BY line_no) - 1) // 200 AS block,
         regexp_replace(regexp_replace(recording_file, '^sensor/', 'truth/'), '_EMG\.txt$', '.txt') AS label_file
  FROM (SELECT DISTINCT recording_file, line_no FROM study_samples)),
marked AS (
  SELECT l.*, EXISTS (SELECT 1 FROM study_gestures g WHERE g.label_file = l.label_file AND l.line_no BETWEEN
    round_even(start_frame * 100 / 30.0, 0) AND round_even(stop_frame * 100 / 30.0, 0)) AS eating
  FROM lines l)
SELECT recording_file, block, count(*) AS n,
       CASE WHEN label_file IN (SELECT label_file FROM study_gestures) THEN avg(eating::INT) END AS eating_share
FROM marked GROUP BY recording_file, block, label_file"""
