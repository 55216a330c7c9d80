"""Census person records: declared columns and cleaning.

Text values arrive padded with blanks (some with tabs), unknowns are ``?``
and some incomes carry a trailing dot.  Cleaning strips white space from
every text column, removes one trailing dot from income and drops rows whose
workclass, occupation or native country is unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import strip_ws

#: Numeric inputs, in feature order.
NUMERIC = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
#: Category inputs, in feature order.
CATEGORICAL = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex",
               "native_country"]
#: All text columns: the categories and the income label.
STRINGS = CATEGORICAL + ["income"]
#: Columns in which ``?`` marks an unknown value that disqualifies the row.
UNKNOWN_CHECKED = ["workclass", "occupation", "native_country"]
UNKNOWN = "?"
#: Column order of a census record.
COLUMNS = ["person_id", "age", "workclass", "fnlwgt", "education", "education_num", "marital_status",
           "occupation", "relationship", "race", "sex", "capital_gain", "capital_loss", "hours_per_week",
           "native_country", "income"]
POSITIVE_INCOME = ">50K"


def strip_census(df: DataFrame) -> DataFrame:
    """Strip white space from every text column and one trailing dot from income."""
    stripped = {c: strip_ws(F.col(c)) for c in STRINGS if c in df.columns}
    if "income" in stripped:
        stripped["income"] = F.regexp_replace(stripped["income"], r"\.$", "")
    return df.withColumns(stripped)


def clean_census(df: DataFrame) -> DataFrame:
    """Stripped rows without unknowns in workclass, occupation or native country."""
    keep = None
    for c in UNKNOWN_CHECKED:
        term = ~F.col(c).eqNullSafe(UNKNOWN)
        keep = term if keep is None else keep & term
    return strip_census(df).where(keep)


def model_rows(df: DataFrame) -> DataFrame:
    """Cleaned rows usable for modelling: hours per week known."""
    return clean_census(df).where(F.col("hours_per_week").isNotNull())


def income_label(income=None):
    """1 for incomes above 50K, else 0."""
    col = F.col("income") if income is None else income
    return (col == POSITIVE_INCOME).cast("int")
