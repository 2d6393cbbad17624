"""Gold: the 37-column feature table, with one row per silver row.

Some features depend on fitted statistics: five quantiles and five vocabularies. Fit and transform
are separate steps, so a fit can be saved, frozen at a cutoff date and applied to new rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lendloom.functions import built_once
from lendloom.functions.dates import days_since
from lendloom.functions.features import (
    RATIO_EPSILON,
    above_flag,
    all_zero_flag,
    bucket_by_edges,
    missing_flag,
    positive_flag,
    replace_negative,
    row_sum,
    smoothed_ratio,
)
from lendloom.layouts import CUSTOMER_COL, DATE_COL, MEASURE_COLS, to_ddl
from lendloom.operators.categories import CategoryEncoder, fit_categories
from lendloom.operators.quantiles import (
    QUANTILE_SCHEMA,
    QUARTILES,
    Quantiles,
    fit_quantiles,
)
from lendloom.operators.rows import select_features, zero_fill
from lendloom.plans.silver import FIRST_LOAN_DATE
from lendloom.session import run_in_parallel
from lendloom.sources.files import (
    list_date_partitions,
    read_parquet,
    write_parquet,
    write_partitioned,
)
from lendloom.sources.paths import list_paths, qualify_path
from lendloom.sources.scratch import create_small_df, stage

# Percentiles fitted for gold: the median age, the high credit utilization threshold, and the
# quartiles of credit history.
FITTED_PERCENTILES = {
    "age": [50],
    "credit_utilization_ratio": [90],
    "credit_history_age": QUARTILES,
}

TEXT_CATEGORIES = [
    "type_of_loan_clean",
    "credit_mix",
    "payment_of_min_amount",
    "payment_behaviour",
]
CATEGORIES = ["hist_bucket", *TEXT_CATEGORIES]
CODE_COLUMNS = [f"{name}_idx" for name in CATEGORIES]

# Default cutoff date for fitting. Later snapshots are transformed with the frozen fit.
FREEZE_DATE = date(2024, 7, 1)

FIT_INPUTS = [*FITTED_PERCENTILES, *TEXT_CATEGORIES]

GOLD_COLUMN_TYPES = {
    CUSTOMER_COL: "string",
    DATE_COL: "date",
    "age_imputed": "double",
    "age_missing": "int",
    "debt_to_income": "double",
    "loan_to_income": "double",
    "has_loans": "int",
    "has_overdue": "int",
    "high_utilization": "int",
    "session_sum": "bigint",
    **dict.fromkeys(MEASURE_COLS, "int"),
    "no_clicks": "int",
    "days_since_first_loan": "int",
    **dict.fromkeys(CODE_COLUMNS, "double"),
}

# Silver columns required to build gold.
GOLD_INPUTS = [
    CUSTOMER_COL,
    DATE_COL,
    *FIT_INPUTS,
    "annual_income",
    "outstanding_debt",
    *MEASURE_COLS,
    "total_loan_amount",
    "total_overdue_amt",
    FIRST_LOAN_DATE,
]


def stage_inputs(silver: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Materialize the silver columns gold needs, so each fitting pass does not recompute them."""
    return stage(select_features(silver, [*GOLD_INPUTS, *extra_cols]))


def with_click_features(df: DataFrame) -> DataFrame:
    """Fill null clickstream measures with 0, then add their sum and an all-zero flag."""
    return zero_fill(df, MEASURE_COLS).withColumns(_click_features())


def loan_features(epsilon: float = RATIO_EPSILON) -> dict[str, Column]:
    """Return expressions for the income ratios, loan flags and days since the first loan."""
    return {
        "debt_to_income": smoothed_ratio("outstanding_debt", "annual_income", epsilon),
        "loan_to_income": smoothed_ratio("total_loan_amount", "annual_income", epsilon),
        "has_loans": positive_flag("total_loan_amount"),
        "has_overdue": positive_flag("total_overdue_amt"),
        "days_since_first_loan": days_since(DATE_COL, FIRST_LOAN_DATE),
    }


def with_row_features(silver: DataFrame) -> DataFrame:
    """Add the gold features that do not depend on fitted statistics."""
    return zero_fill(silver, MEASURE_COLS).withColumns(_row_features())


def history_bucket(quantiles: Quantiles) -> Column:
    """Return the credit history quartile, 0 to 3. A missing history falls in bucket 3."""
    return bucket_by_edges(
        "credit_history_age", quantiles.values("credit_history_age", QUARTILES)
    )


def fitted_features(
    age_quantiles: Sequence,
    utilization_quantiles: Sequence,
    history_quantiles: Sequence,
) -> dict[str, Column]:
    """Build the features that depend on ``FITTED_PERCENTILES``, from literal values or columns."""
    return {
        "age_imputed": replace_negative("age", *age_quantiles),
        "high_utilization": above_flag(
            "credit_utilization_ratio", *utilization_quantiles
        ),
        "hist_bucket": bucket_by_edges("credit_history_age", history_quantiles),
    }


def fit_vocabulary(silver: DataFrame, quantiles: Quantiles) -> DataFrame:
    """Fit the five categorical vocabularies. The history bucket needs the fitted quartiles."""
    return fit_categories(
        silver.withColumn("hist_bucket", history_bucket(quantiles)), CATEGORIES
    )


class GoldFit:
    """Fitted quantiles and vocabularies, and the silver-to-gold transform that applies them.

    A saved fit records its vocabulary path in the metadata of the encoded gold columns.
    """

    def __init__(
        self, quantiles: Quantiles, vocabulary: DataFrame, path: str | None = None
    ):
        self.quantiles = quantiles
        self.vocabulary = vocabulary
        self.path = path

    @classmethod
    def fit(
        cls, silver: DataFrame, exact: bool = False, known_ages_only: bool = False
    ) -> GoldFit:
        """Fit on materialized silver rows: all quantiles together, then all vocabularies.

        Missing ages count as -1 toward the median, unless ``known_ages_only`` is set.
        """
        if known_ages_only:
            silver = silver.withColumn("age", when(col("age") >= 0, col("age")))
        quantiles = fit_quantiles(silver, FITTED_PERCENTILES, exact)
        return cls(quantiles, fit_vocabulary(silver, quantiles))

    @classmethod
    def fit_before(cls, silver: DataFrame, cutoff: date) -> GoldFit:
        """Fit with exact quantiles on rows dated before ``cutoff``, to prevent data leakage."""
        return cls.fit(silver.filter(col(DATE_COL) < cutoff), exact=True)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GoldFit:
        """Load a fit written by ``save``."""
        quantiles = spark.read.schema(QUANTILE_SCHEMA).parquet(f"{path}/quantiles")
        return cls(
            Quantiles.from_table(quantiles),
            read_parquet(spark, f"{path}/vocabulary"),
            path,
        )

    def save(self, path: str) -> GoldFit:
        """Write ``quantiles`` and ``vocabulary`` tables under ``path`` and return the saved fit."""
        spark = self.vocabulary.sparkSession
        _, saved_vocabulary = run_in_parallel(
            spark,
            lambda: write_parquet(self.quantiles.to_table(spark), f"{path}/quantiles"),
            lambda: write_parquet(self.vocabulary, f"{path}/vocabulary"),
        )
        vocabulary = self.vocabulary if self.vocabulary.isLocal() else saved_vocabulary
        return GoldFit(self.quantiles, vocabulary, path)

    def transform(self, silver: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
        """Transform silver rows to gold, appending the input columns named in ``extra_cols``."""
        quantile_values = [
            self.quantiles.values(name, percentiles)
            for name, percentiles in FITTED_PERCENTILES.items()
        ]
        features = with_row_features(silver).withColumns(
            fitted_features(*quantile_values)
        )
        return select_features(
            self._encoder.encode(features), [*GOLD_COLUMN_TYPES, *extra_cols]
        )

    @cached_property
    def _encoder(self) -> CategoryEncoder:
        vocabulary_path = self.path and qualify_path(
            self.vocabulary.sparkSession, f"{self.path}/vocabulary"
        )
        return CategoryEncoder(self.vocabulary, CATEGORIES, vocabulary_path)


def store_gold(
    spark: SparkSession,
    silver_path: str,
    gold_path: str,
    fit_path: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Fit on the stored silver table and overwrite the whole gold table, partitioned by date.

    The fit, including all category labels, is saved to ``fit_path`` (default ``<gold_path>_fit``).
    ``exact`` makes the quantiles, and therefore the table, independent of the partitioning.
    """
    silver = read_parquet(spark, silver_path)
    # Save the fit first, so a complete gold table always has the fit it was built with.
    fit = GoldFit.fit(silver, exact).save(fit_path or f"{gold_path.rstrip('/')}_fit")
    return write_partitioned(fit.transform(silver), gold_path, DATE_COL)


def read_gold(
    spark: SparkSession,
    gold_path: str,
    first: date | None = None,
    last: date | None = None,
) -> DataFrame:
    """Read the gold table, optionally pruning partitions to an inclusive date range."""
    if not list_paths(spark, gold_path):
        raise FileNotFoundError(f"There is no gold table at {gold_path}.")
    if first or last:
        date_partitions = list_date_partitions(spark, gold_path, DATE_COL).items()
        partition_paths = [
            path
            for day, path in date_partitions
            if (first or day) <= day <= (last or day)
        ]
    else:
        partition_paths = list_paths(spark, f"{gold_path}/{DATE_COL}=*")
    if not partition_paths:
        return create_small_df(spark, [], to_ddl(GOLD_COLUMN_TYPES))
    df = spark.read.option("basePath", gold_path).parquet(*partition_paths)
    return select_features(
        df.withColumn(DATE_COL, col(DATE_COL).cast("date")), list(GOLD_COLUMN_TYPES)
    )


@built_once
def _click_features() -> dict[str, Column]:
    return {
        "session_sum": row_sum(MEASURE_COLS),
        "no_clicks": all_zero_flag(MEASURE_COLS),
    }


@built_once
def _row_features() -> dict[str, Column]:
    return {"age_missing": missing_flag("age"), **loan_features(), **_click_features()}
