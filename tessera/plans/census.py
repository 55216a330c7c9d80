"""Census income profiling: cleaning, profiles, encodings, models and their reports."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import models as M
from tessera.operators.encoding import OneHot, Scaler, category_dictionary, code_column, fit_levels, fit_one_hot, fit_scaler
from tessera.operators.evaluation import classification_report, weighted_summary
from tessera.operators.linear import fit_linear
from tessera.operators.ordering import seeded_positions
from tessera.operators.profiling import (
    binned_counts,
    box_summary,
    box_summary_approx,
    class_crosstab,
    column_profile,
    correlation_matrix,
    marker_counts,
    segment_shares,
    value_counts,
)
from tessera.session import materialize, read_table, workspace
from tessera.sources.census import (
    CATEGORICAL,
    COLUMNS,
    NUMERIC,
    POSITIVE_INCOME,
    STRINGS,
    UNKNOWN,
    UNKNOWN_CHECKED,
    clean_census,
    income_label,
    model_rows,
    strip_census,
)
from tessera.sources.sinks import write_table

#: Right-closed weekly-hours bins: (0,15], (15,25], ..., (75,85], (85,inf).
HOURS_EDGES = [0, 15, 25, 35, 45, 55, 65, 75, 85]
#: Correlation thresholds for screening features against income.
SCREEN_ABOVE, SCREEN_BELOW = 0.20, -0.18
#: Seed of the census train/test split and of the seeded models.
SPLIT_SEED = 99
TEST_SHARE_TENTHS = 3


def _census(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "census")


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_census(_census(spark, data_dir))


def census_clean_load(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Clean the census table, report unknown markers per column, write the cleaned table."""
    out = output or workspace(spark, "census_clean_load")
    raw = _census(spark, data_dir)
    write_table(marker_counts(raw, STRINGS), f"{out}/unknown_counts")
    write_table(clean_census(raw).select(*COLUMNS), f"{out}/census_clean")
    return spark.read.parquet(f"{out}/census_clean")


def census_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, row count and null count of every census column as delivered."""
    return column_profile(_census(spark, data_dir))


def census_unknown_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ``?`` markers in every census text column, zeros included."""
    return marker_counts(_census(spark, data_dir), STRINGS)


def census_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency and rank of every value of every text column, per income class and overall."""
    return value_counts(_clean(spark, data_dir), STRINGS, by="income")


def census_income_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons per education number, one count column per income class."""
    return class_crosstab(_clean(spark, data_dir), "education_num", "income", ["<=50K", ">50K"],
                          ["below_50k", "above_50k"])


def census_segment_shares(spark: SparkSession, data_dir: str,
                          pairs: tuple[tuple[str, str], ...] = (("income", "sex"), ("relationship", "income"))) -> DataFrame:
    """Joint, conditional and marginal shares of segment pairs."""
    return segment_shares(_clean(spark, data_dir), pairs)


def census_hours_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly-hours histogram per income class, right-closed bins, empty bins at 0."""
    return binned_counts(_clean(spark, data_dir), "hours_per_week", HOURS_EDGES, by="income")


def census_box_summary(spark: SparkSession, data_dir: str,
                       cols: tuple[str, ...] = ("age", "hours_per_week", "education_num", "capital_gain")) -> DataFrame:
    """Exact box-plot numbers per column and income class (null class = everyone)."""
    return box_summary(_clean(spark, data_dir), cols, by="income")


def census_box_summary_approx(spark: SparkSession, data_dir: str,
                              cols: tuple[str, ...] = ("age", "hours_per_week", "education_num", "capital_gain",
                                                       "fnlwgt")) -> DataFrame:
    """Box-plot numbers from approximate quartiles, for columns with many distinct values."""
    return box_summary_approx(_clean(spark, data_dir), cols, by="income")


#: Columns of the correlation matrix, in record order, person_id excluded.
CORRELATED = [c for c in COLUMNS if c != "person_id"]


def coded_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned rows with known hours, every text column replaced by its sorted code."""
    rows = _clean(spark, data_dir).where(F.col("hours_per_week").isNotNull())
    levels = fit_levels(rows, STRINGS)
    return rows.withColumns({c: code_column(c, levels[c]) for c in STRINGS})


def census_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every ordered pair of the 15 census columns after coding categories."""
    return correlation_matrix(coded_census(spark, data_dir), CORRELATED)


def census_feature_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns whose r with income is above 0.20 (positive) or below -0.18 (negative)."""
    r = census_correlations(spark, data_dir).where((F.col("b") == "income") & (F.col("a") != "income"))
    direction = F.when(F.col("r") > SCREEN_ABOVE, "positive").when(F.col("r") < SCREEN_BELOW, "negative")
    return r.select(F.col("a").alias("column"), "r", direction.alias("direction")).where(F.col("direction").isNotNull())


def census_segment_points(spark: SparkSession, data_dir: str, income: str = POSITIVE_INCOME,
                          x: str = "age", y: str = "capital_gain") -> DataFrame:
    """Rows of one income class with the two columns of a scatter plot."""
    return _clean(spark, data_dir).where(F.col("income") == income).select("person_id", x, y)


#: Columns that make up a marketing profile, in ranking order.
PROFILE = ["age_group", "sex", "marital_status", "education"]


def marketing_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups by age, sex, marital status and education, ranked by persons earning at most 50K.

    The profile table is bounded by the values of its four columns, so one
    task can rank it.
    """
    below = F.col("income") == "<=50K"
    rows = clean_census(read_table(spark, data_dir, "census")).withColumn(
        "age_group", F.when(F.col("age") < 34, "under 34").when(F.col("age") >= 34, "34 and over"))
    profiles = rows.groupBy(*PROFILE).agg(
        F.count(F.lit(1)).alias("persons"),
        F.count_if(below).alias("below_50k"),
        F.count_if(F.col("income") == POSITIVE_INCOME).alias("above_50k"),
        F.coalesce(F.sum(F.when(below, F.col("fnlwgt"))), F.lit(0)).alias("people_below"))
    everyone = Window.partitionBy()
    return profiles.select(
        F.row_number().over(everyone.orderBy(F.col("below_50k").desc(), *PROFILE)).alias("rank"),
        *PROFILE, "persons", "below_50k", "above_50k",
        (F.col("below_50k") / F.col("persons")).alias("share_below"),
        F.try_divide("below_50k", F.sum("below_50k").over(everyone)).alias("class_share"),
        "people_below")


#: Personal factors of the search for combinations, in the order in which they are named.
FACTORS = ["age_group", "workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country"]


def income_factors(spark: SparkSession, data_dir: str, least_percent: int = 1) -> DataFrame:
    """Combinations of factors that go with an income of at most 50K, each factor adding something.

    A combination counts if ``least_percent`` of all persons have it and its
    share of small incomes is above that of everyone and of every combination
    with some of its factors.  Columns: factors, n_factors, persons,
    below_50k, share_below, lift.
    """
    people = clean_census(_census(spark, data_dir)).withColumn("age_group", F.when(F.col("age") < 34, "under 34").otherwise("34 and over"))
    small = F.col("income") == "<=50K"
    # Equal people are counted first; each kind then adds to all its combinations.
    kinds = materialize(people.groupBy(*FACTORS).agg(F.count("*").alias("persons"), F.count_if(small).alias("below_50k")))
    total = kinds.agg(F.sum("persons").alias("persons"), F.sum("below_50k").alias("below_50k")).first()
    if not total.persons:
        total = {"persons": 1, "below_50k": 0}
    named = F.array(*[F.concat(F.lit(f"{f}="), F.col(f)) for f in FACTORS])
    subsets = lambda items: F.transform(
        F.sequence(F.lit(1), (F.pow(F.lit(2), F.size(items)) - 1).cast("int")),
        lambda mask: F.filter(items, lambda _, i: F.getbit(mask, i) == 1))
    combined = kinds.select(F.explode(subsets(named)).alias("items"), "persons", "below_50k").groupBy("items").agg(
        F.sum("persons").alias("persons"), F.sum("below_50k").alias("below_50k"))
    # At most 100 / least_percent combinations of each set of factors are left.
    frequent = materialize(combined.where(F.col("persons") * 100 >= least_percent * total["persons"]).withColumn(
        "share", F.col("below_50k") / F.col("persons")))
    parts = frequent.select(F.col("items").alias("whole"), F.explode(subsets(F.col("items"))).alias("items")).where("items != whole")
    best = parts.join(frequent, "items").groupBy("whole").agg(F.max("share").alias("best"))
    overall = total["below_50k"] / total["persons"]
    judged = frequent.join(best, frequent["items"] == best["whole"], "left")
    return judged.where((F.col("share") > overall) & (F.col("share") > F.coalesce("best", F.lit(-1.0)))).select(
        F.array_join("items", " & ").alias("factors"), F.size("items").alias("n_factors"), "persons", "below_50k",
        F.col("share").alias("share_below"), (F.col("share") / overall).alias("lift"))


def census_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary of every text column: value, 0-based sorted code and row count."""
    return category_dictionary(_clean(spark, data_dir), STRINGS)


# ---------------------------------------------------------------------------
# Encoded features, split and models


def _encode(rows: DataFrame, enc: OneHot) -> DataFrame:
    return rows.select("person_id", enc.features().alias("features"), income_label().alias("label"))


def census_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature vector (six numbers, then indicators without each first level) and 0/1 label."""
    rows = model_rows(_census(spark, data_dir))
    return _encode(rows, fit_one_hot(rows, NUMERIC, CATEGORICAL))


def census_standardized(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot features scaled to zero mean and unit population deviation over all rows."""
    encoded = census_one_hot(spark, data_dir)
    scaler = fit_scaler(encoded)
    return encoded.select("person_id", scaler.transform().alias("features"), "label")


def split_rows(rows: DataFrame, n: int, seed: int = SPLIT_SEED) -> DataFrame:
    """Tag rows ``test`` (exactly ceil(0.3 n)) or ``train`` by a seeded order of person_id."""
    n_test = (TEST_SHARE_TENTHS * n + 9) // 10
    ranked = seeded_positions(rows, ["person_id"], seed, name="_pos")
    return ranked.withColumn("split", F.when(F.col("_pos") < n_test, "test").otherwise("train")).drop("_pos")


def census_train_test_split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Seeded, unstratified 70/30 split with an exact test size: person_id, split."""
    rows = model_rows(_census(spark, data_dir)).select("person_id")
    return split_rows(rows, rows.count(), seed)


@dataclass
class Prepared:
    encoder: OneHot
    scaler: Scaler
    train: DataFrame
    test: DataFrame
    max_bins: int


def prepare(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> Prepared:
    """Clean, split, encode and scale the census rows for model fitting.

    Levels come from all model rows, also those that only test rows hold; the
    scaler is fitted on training rows.  Cleaned rows are stored once with their
    split, as every fit and prediction reads them.  Training rows are laid out
    canonically, then encoded and cached for the iterative fits.
    """
    rows = model_rows(_census(spark, data_dir))
    n = rows.count()
    split = materialize(split_rows(rows, n, seed))
    enc = fit_one_hot(split, NUMERIC, CATEGORICAL)
    partitions = max(M.TRAIN_PARTITIONS, -(-n // M.TRAIN_ROWS))
    encode = lambda part: part.select("person_id", "split", enc.features().alias("features"), income_label().alias("label"))
    train, test = split.where(F.col("split") == "train"), split.where(F.col("split") == "test")
    scaler = fit_scaler(encode(train))
    scale = lambda part: encode(part).withColumn("features", scaler.transform())
    return Prepared(enc, scaler, scale(M.canonical_layout(train, "person_id", partitions)).persist(), scale(test), M.MAX_BINS)


def _model_predictions(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    prep = prepare(spark, data_dir)
    model = M.fit(name, prep.train, prep.max_bins)
    prep.train.unpersist()
    return M.predict(model, prep.test, ("person_id", "label"))


def census_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of an L2 logistic regression (C = 1): person_id, label, prediction."""
    return _model_predictions(spark, data_dir, "logistic_regression")


def census_decision_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of an entropy decision tree of depth 4."""
    return _model_predictions(spark, data_dir, "decision_tree")


def census_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of a forest of 1000 entropy trees of depth 4."""
    return _model_predictions(spark, data_dir, "random_forest")


def census_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test predictions of a linear SVM (hinge loss, C = 1)."""
    return _model_predictions(spark, data_dir, "linear_svm")


def income_prediction_all_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Income class and its probability for every person on file, also those with unknown values.

    A logistic regression learns from all cleaned rows.  An unknown value, or
    one that no such row has, sets no indicator of its column; unknown weekly
    hours count as the mean.  Columns: person_id, in_training, label,
    probability of more than 50K, prediction.
    """
    rows = model_rows(_census(spark, data_dir))
    encoder = fit_one_hot(rows, NUMERIC, CATEGORICAL)
    size = len(encoder.names)
    encoded = _encode(rows, encoder)
    scaler = fit_scaler(encoded)
    if not scaler.means:  # no row to learn from
        scaler = Scaler((0.0,) * size, (0.0,) * size)
    train = encoded.withColumn("features", scaler.transform()).persist()
    model = fit_linear(train, size)
    train.unpersist()
    known = F.col("hours_per_week").isNotNull()
    for column in UNKNOWN_CHECKED:
        known &= F.col(column) != UNKNOWN
    hours = F.coalesce(F.col("hours_per_week").cast("double"), F.lit(scaler.means[NUMERIC.index("hours_per_week")]))
    people = strip_census(_census(spark, data_dir)).withColumn("in_training", known).withColumn("hours_per_week", hours)
    features = people.select("person_id", "in_training", income_label().alias("label"), encoder.features().alias("features"))
    scored = features.withColumn("features", scaler.transform()).withColumn("probability", model.probability())
    return scored.select("person_id", "in_training", "label", "probability", (F.col("probability") > 0.5).cast("int").alias("prediction"))


def fit_all(prep: Prepared) -> dict:
    return {name: M.fit(name, prep.train, prep.max_bins) for name in M.MODEL_NAMES}


def importance_table(spark: SparkSession, prep: Prepared, fitted: dict) -> DataFrame:
    names = prep.encoder.names
    rows = [(model, feat, float(v), bool(v > 0))
            for model, m in fitted.items() for feat, v in zip(names, M.importances(model, m))]
    return spark.createDataFrame(rows, "model string, feature string, importance double, positive boolean")


def census_feature_importances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Importance of every encoded feature in each of the four models."""
    prep = prepare(spark, data_dir)
    fitted = fit_all(prep)
    prep.train.unpersist()
    return importance_table(spark, prep, fitted)


def census_top_features(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k features of largest signed importance per model, ranked 1..k."""
    from pyspark.sql import Window

    imp = census_feature_importances(spark, data_dir)
    rank = F.row_number().over(Window.partitionBy("model").orderBy(F.col("importance").desc(), F.col("feature")))
    return imp.withColumn("rank", rank.cast("int")).where(F.col("rank") <= k).select("model", "rank", "feature",
                                                                                     "importance")


def census_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class and averaged precision, recall, F1 of the logistic regression on test rows."""
    return classification_report(census_logistic_regression(spark, data_dir))


def census_income_models(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Whole census job: four classifiers compared on the test rows.

    Scaling is fitted on training rows only; the fitted models are saved below
    the output folder.
    """
    prep = prepare(spark, data_dir)
    fitted = fit_all(prep)
    out = output or workspace(spark, "census_income_models")
    parts = []
    for name, model in fitted.items():
        M.save(spark, model, f"{out}/models/{name}")
        preds = M.predict(model, prep.test, ("person_id", "label"))
        parts.append(weighted_summary(preds).select(F.lit(name).alias("model"), "accuracy", "precision", "recall",
                                                    "f1_score"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    write_table(result, f"{out}/comparison")
    prep.train.unpersist()
    return spark.read.parquet(f"{out}/comparison")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

def _strip_sql(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


_CLEAN_SQL = (
    "clean AS (SELECT person_id, age, "
    + ", ".join(
        f"{_strip_sql(c)} AS {c}" if c in STRINGS and c != "income"
        else (f"regexp_replace({_strip_sql('income')}, '\\.$', '') AS income" if c == "income" else c)
        for c in COLUMNS[2:]
    )
    + " FROM census WHERE "
    + " AND ".join(f"{_strip_sql(c)} IS DISTINCT FROM '?'" for c in ("workclass", "occupation", "native_country"))
    + ")"
)

CENSUS_CLEAN_LOAD_SQL = f"WITH {_CLEAN_SQL} SELECT {', '.join(COLUMNS)} FROM clean"

_DTYPES = {"person_id": "bigint", "fnlwgt": "bigint", "age": "int", "education_num": "int", "capital_gain": "int",
           "capital_loss": "int", "hours_per_week": "int"}

CENSUS_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", '{_DTYPES.get(c, 'string')}' AS dtype, count(*) AS n_rows, count({c}) AS non_null, "
    f"count(*) - count({c}) AS nulls FROM census" for c in COLUMNS)

CENSUS_UNKNOWN_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {_strip_sql(c)} = '?') AS n FROM census" for c in STRINGS)

_MELT_SQL = " UNION ALL ".join(f"SELECT '{c}' AS \"column\", income, {c} AS value FROM clean" for c in STRINGS)

CENSUS_VALUE_COUNTS_SQL = f"""WITH {_CLEAN_SQL}, m AS ({_MELT_SQL}),
c AS (SELECT \"column\", income, value, count(*) AS n FROM m GROUP BY \"column\", income, value
      UNION ALL SELECT \"column\", NULL, value, count(*) FROM m GROUP BY \"column\", value)
SELECT \"column\", income, value, n,
       CAST(row_number() OVER (PARTITION BY \"column\", income ORDER BY n DESC, value) AS INT) AS rank FROM c"""

CENSUS_INCOME_CROSSTAB_SQL = f"""WITH {_CLEAN_SQL}
SELECT education_num, CASE WHEN count(*) FILTER (WHERE income = '<=50K') > 0 THEN count(*) FILTER (WHERE income = '<=50K') END AS below_50k,
       CASE WHEN count(*) FILTER (WHERE income = '>50K') > 0 THEN count(*) FILTER (WHERE income = '>50K') END AS above_50k
FROM clean GROUP BY education_num"""

CENSUS_SEGMENT_SHARES_SQL = f"""WITH {_CLEAN_SQL},
c AS (SELECT 'income:sex' AS pair, income AS outer_value, sex AS inner_value, count(*) AS n FROM clean GROUP BY 2, 3
      UNION ALL SELECT 'relationship:income', relationship, income, count(*) FROM clean GROUP BY 2, 3)
SELECT pair, outer_value, inner_value, n, n / sum(n) OVER (PARTITION BY pair) AS share_all,
       n / sum(n) OVER (PARTITION BY pair, outer_value) AS share_within,
       sum(n) OVER (PARTITION BY pair, outer_value) / sum(n) OVER (PARTITION BY pair) AS outer_share FROM c"""

CENSUS_HOURS_HISTOGRAM_SQL = f"""WITH {_CLEAN_SQL},
bins(bin_low, bin_high, bin_label) AS (VALUES (0, 15, '0-15'), (15, 25, '15-25'), (25, 35, '25-35'), (35, 45, '35-45'),
  (45, 55, '45-55'), (55, 65, '55-65'), (65, 75, '65-75'), (75, 85, '75-85'), (85, NULL, '85+')),
classes AS (SELECT DISTINCT income FROM clean)
SELECT classes.income, bin_low, bin_label,
       (SELECT count(*) FROM clean WHERE clean.income = classes.income AND hours_per_week > bin_low
          AND (bin_high IS NULL OR hours_per_week <= bin_high)) AS n
FROM classes, bins"""

_BOX_COLS = ("age", "hours_per_week", "education_num", "capital_gain")
_BOX_MELT = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", income, CAST({c} AS DOUBLE) AS value FROM clean WHERE {c} IS NOT NULL" for c in _BOX_COLS)

CENSUS_BOX_SUMMARY_SQL = f"""WITH {_CLEAN_SQL}, m0 AS ({_BOX_MELT}),
m AS (SELECT * FROM m0 UNION ALL SELECT \"column\", NULL, value FROM m0),
q AS (SELECT \"column\", income, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
             quantile_cont(value, 0.75) AS q3 FROM m GROUP BY \"column\", income)
SELECT q.\"column\", q.income, q1, median, q3,
       min(value) FILTER (WHERE value >= q1 - 1.5 * (q3 - q1)) AS low,
       max(value) FILTER (WHERE value <= q3 + 1.5 * (q3 - q1)) AS high,
       count(*) FILTER (WHERE value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1)) AS outliers
FROM q JOIN m ON q.\"column\" = m.\"column\" AND q.income IS NOT DISTINCT FROM m.income
GROUP BY q.\"column\", q.income, q1, median, q3"""

_CODED_SQL = _CLEAN_SQL + ", kept AS (SELECT * FROM clean WHERE hours_per_week IS NOT NULL), coded AS (SELECT " + ", ".join(
    f"(SELECT count(DISTINCT k2.{c}) FROM kept k2 WHERE k2.{c} < kept.{c}) AS {c}" if c in STRINGS else c
    for c in COLUMNS if c != "person_id") + " FROM kept)"

CENSUS_CORRELATIONS_SQL = "WITH " + _CODED_SQL + " " + " UNION ALL ".join(
    f"SELECT '{a}' AS a, '{b}' AS b, "
    + (f"CASE WHEN stddev_pop({a}) > 0 THEN 1.0 END" if a == b
       else f"CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 THEN corr({a}, {b}) END")
    + " AS r FROM coded"
    for a in CORRELATED for b in CORRELATED)

CENSUS_FEATURE_SCREEN_SQL = f"""SELECT a AS \"column\", r, CASE WHEN r > 0.20 THEN 'positive' ELSE 'negative' END AS direction
FROM ({CENSUS_CORRELATIONS_SQL}) WHERE b = 'income' AND a <> 'income' AND (r > 0.20 OR r < -0.18)"""

CENSUS_SEGMENT_POINTS_SQL = f"WITH {_CLEAN_SQL} SELECT person_id, age, capital_gain FROM clean WHERE income = '>50K'"

CENSUS_CATEGORY_CODES_SQL = f"""WITH {_CLEAN_SQL}, m AS ({_MELT_SQL})
SELECT \"column\", value, CAST(row_number() OVER (PARTITION BY \"column\" ORDER BY value) - 1 AS INT) AS code, n
FROM (SELECT \"column\", value, count(*) AS n FROM m WHERE value IS NOT NULL GROUP BY \"column\", value)"""

_LEVEL_LISTS = ", ".join(f"list_sort(list(DISTINCT {c})) AS {c}" for c in CATEGORICAL)
_INDICATORS = " || ".join(
    f"list_transform(list_slice(lv.{c}, 2, len(lv.{c})), lambda v: CASE WHEN kept.{c} = v THEN 1.0 ELSE 0.0 END)"
    for c in CATEGORICAL)

CENSUS_ONE_HOT_SQL = f"""WITH {_CLEAN_SQL}, kept AS (SELECT * FROM clean WHERE hours_per_week IS NOT NULL),
lv AS (SELECT {_LEVEL_LISTS} FROM kept)
SELECT person_id,
       [{', '.join(f'CAST(kept.{c} AS DOUBLE)' for c in NUMERIC)}] || {_INDICATORS} AS features,
       CAST(CASE WHEN income = '>50K' THEN 1 ELSE 0 END AS INT) AS label
FROM kept, lv"""

MARKETING_PROFILES_SQL = f"""WITH {_CLEAN_SQL},
p AS (
  SELECT CASE WHEN age < 34 THEN 'under 34' WHEN age >= 34 THEN '34 and over' END AS age_group, sex, marital_status, education,
         count(*) AS persons, count(*) FILTER (income = '<=50K') AS below_50k, count(*) FILTER (income = '>50K') AS above_50k,
         CAST(coalesce(sum(fnlwgt) FILTER (income = '<=50K'), 0) AS BIGINT) AS people_below
  FROM clean GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY below_50k DESC, age_group NULLS FIRST, sex NULLS FIRST, marital_status NULLS FIRST,
                               education NULLS FIRST) AS INT) AS rank,
       age_group, sex, marital_status, education, persons, below_50k, above_50k, below_50k / persons AS share_below,
       below_50k / (SELECT sum(below_50k) FROM p) AS class_share, people_below
FROM p"""

_NAMED_FACTORS = ", ".join(f"'{f}=' || {f}" for f in FACTORS)
_WITHIN = " AND ".join(f"(s.{f} IS NULL OR s.{f} = c.{f})" for f in FACTORS)

INCOME_FACTORS_SQL = f"""WITH {_CLEAN_SQL},
c AS MATERIALIZED (
  SELECT {", ".join(FACTORS)}, count(*) AS persons, count(*) FILTER (income = '<=50K') AS below_50k, below_50k / persons AS share,
         list_filter([{_NAMED_FACTORS}], lambda v: v IS NOT NULL) AS items
  FROM (SELECT *, CASE WHEN age < 34 THEN 'under 34' ELSE '34 and over' END AS age_group FROM clean)
  GROUP BY CUBE ({", ".join(FACTORS)}) HAVING count(*) * 100 >= (SELECT count(*) FROM clean))
SELECT array_to_string(items, ' & ') AS factors, CAST(len(items) AS INT) AS n_factors, persons, below_50k, share AS share_below,
       share / (SELECT share FROM c WHERE len(items) = 0) AS lift
FROM c WHERE len(items) > 0 AND NOT EXISTS (SELECT 1 FROM c s WHERE len(s.items) < len(c.items) AND s.share >= c.share AND {_WITHIN})"""
