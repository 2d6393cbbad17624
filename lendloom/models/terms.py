"""Transform features into bounded, non-null numeric terms for linear models."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, greatest, least, lit, log1p, signum, when

from lendloom.functions import ColumnOrName, as_column, built_once
from lendloom.functions.cleaning import zero_if_null
from lendloom.functions.parsing import finite
from lendloom.layouts import CUSTOMER_COL, MEASURE_COLS
from lendloom.operators.effects import TargetEncoder, encoding_column_name
from lendloom.operators.rows import select_features
from lendloom.plans.gold import CODE_COLUMNS
from lendloom.plans.labels import LABEL
from lendloom.plans.publishing import EXTREME_RATIO_THRESHOLD
from lendloom.sources.scratch import stage

# A term is named after its feature, with a ":qualifier" suffix if the feature has several terms.
Terms = dict[str, Column]

FLAG_COLUMNS = [
    "has_loans",
    "has_overdue",
    "high_utilization",
    "no_clicks",
    "age_missing",
]

_COALESCE_MAX_PARTITIONS = 10_000_000


def get_source_feature(term: str) -> str:
    """Return the name of the feature that a term is derived from."""
    return term.partition(":")[0]


def assemble_features(terms: Iterable[Column]) -> Column:
    """Assemble the terms into a Spark ML ``features`` vector column.

    Keep each term simple. Spark's codegen emits one method for all of them, and the JVM does not
    JIT-compile a method that is too large.
    """
    return array_to_vector(array(*terms).cast("array<double>")).alias("features")


def clamp(column: ColumnOrName, lower: float, upper: float) -> Column:
    """Clamp a value to ``[lower, upper]``. Null maps to the lower bound."""
    return least(greatest(column, lit(lower)), lit(upper))


def signed_log(column: ColumnOrName) -> Column:
    """Apply a signed log transform to dampen outliers. Non-finite values become null."""
    value = as_column(column).cast("double")
    return finite(signum(value) * log1p(F.abs(value)))


def gap_free(name: str, column: Column | None = None) -> Terms:
    """Return two terms: the value with nulls filled with 0, and a missing-value indicator."""
    value = col(name) if column is None else column
    return {name: zero_if_null(value), f"{name}:missing": value.isNull().cast("int")}


def target_encoding_terms(
    categorical_cols: Iterable[str], num_targets: int = 1
) -> Terms:
    """Return one term per categorical column and target, for rows encoded by ``TargetEncoder``."""
    return {
        f"{name}:{n}": col(encoding_column_name(name))[n]
        for name in categorical_cols
        for n in range(num_targets)
    }


@built_once
def scorecard_terms() -> Terms:
    """Return a small set of terms whose weights a credit officer can interpret directly."""
    return {
        **{name: col(name) for name in FLAG_COLUMNS},
        "debt_to_income": clamp("debt_to_income", 0, 1),
        **{name: col(name) / 100 for name in MEASURE_COLS},
    }


@built_once
def risk_terms() -> Terms:
    """Return terms for numeric gold features. Ratios inflated by missing income count as null."""
    terms = {name: col(name) for name in [*FLAG_COLUMNS, *MEASURE_COLS]}
    for name in ["debt_to_income", "loan_to_income"]:
        is_valid = col(name).between(0, EXTREME_RATIO_THRESHOLD)
        terms |= gap_free(name, when(is_valid, least(name, lit(1))))
    terms["age_imputed"] = clamp("age_imputed", 18, 100)
    # A negative value reveals a future loan, so floor it at 0 to prevent data leakage.
    terms["days_since_first_loan"] = log1p(greatest("days_since_first_loan", lit(0)))
    return terms


def stage_terms(
    gold_df: DataFrame, terms: Terms, keep_cols: Sequence[str]
) -> DataFrame:
    """Materialise ``keep_cols`` followed by the terms computed from the gold rows."""
    return stage(select_features(gold_df.withColumns(terms), [*keep_cols, *terms]))


def fit_target_encoder(train_df: DataFrame) -> TargetEncoder:
    """Fit a target encoder on the five categorical gold columns against the default label."""
    return TargetEncoder.fit(train_df, CODE_COLUMNS, [col(LABEL)], CUSTOMER_COL)


def with_target_encodings(
    gold_df: DataFrame, encoder: TargetEncoder, training_unit_col: str | None = None
) -> DataFrame:
    """Add target encoding columns to gold rows using ``TargetEncoder.add_to``.

    Whole-stage codegen would fuse the gold features, these joins and the downstream terms into one
    method too large to JIT-compile. The ``coalesce`` splits that method in two without a shuffle.
    """
    return encoder.add_to(gold_df.coalesce(_COALESCE_MAX_PARTITIONS), training_unit_col)


def all_risk_terms() -> Terms:
    """Return the numeric gold terms plus one target encoding term per categorical column."""
    return risk_terms() | target_encoding_terms(CODE_COLUMNS)


def build_risk_vectors(encoded_df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Return ``keep_cols`` and all risk terms assembled into a Spark ML ``features`` vector."""
    terms_df = stage_terms(encoded_df, all_risk_terms(), keep_cols)
    return terms_df.select(*keep_cols, assemble_features(map(col, all_risk_terms())))
