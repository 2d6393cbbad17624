"""Training, scoring, explaining and backtesting the default model.

Quantiles and category codes are always fitted on the training period only and saved with the
model, which prevents data leakage from the scored period. ``labelled_df`` always refers to
materialised silver rows joined with their key's label.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count_if,
    inline,
    lit,
    posexplode_outer,
    sort_array,
    struct,
    when,
)

from lendloom.layouts import DATE_COL, KEY_COLS
from lendloom.models.evaluation import PROBABILITY_COL, compute_auc_and_brier
from lendloom.models.logistic import RiskModel
from lendloom.operators.joins import LookupTable
from lendloom.operators.rows import union_by_name
from lendloom.plans.cleaning import drop_null_keys
from lendloom.plans.gold import GoldFit
from lendloom.plans.labels import LABEL, has_label
from lendloom.session import map_in_parallel, run_in_parallel
from lendloom.sources.files import write_parquet
from lendloom.sources.paths import is_complete

MAX_REASONS = 4


class Period(NamedTuple):
    """A date range from ``start`` (inclusive) to ``end`` (exclusive)."""

    start: date
    end: date

    def holds(self) -> Column:
        """Return a predicate that is true for snapshots dated within the period."""
        return (col(DATE_COL) >= self.start) & (col(DATE_COL) < self.end)


def get_quarters_from(start_date: date, num_quarters: int) -> list[Period]:
    """Return consecutive quarters beginning at ``start_date``, the first day of a month."""
    months = [
        start_date.year * 12 + start_date.month - 1 + 3 * n
        for n in range(num_quarters + 1)
    ]
    starts = [date(month // 12, month % 12 + 1, 1) for month in months]
    return [Period(start, end) for start, end in zip(starts, starts[1:])]


def get_quarters_before(end_date: date, num_quarters: int) -> list[Period]:
    """Return consecutive quarters ending just before ``end_date``, the first day of a month."""
    month = end_date.year * 12 + end_date.month - 1 - 3 * num_quarters
    return get_quarters_from(date(month // 12, month % 12 + 1, 1), num_quarters)


def prepare_train_test_split(
    labelled_df: DataFrame, test_period: Period
) -> tuple[GoldFit, DataFrame, DataFrame]:
    """Return the feature transformer and the labelled gold rows before and within the test period.

    The transformer is fitted on all rows before the period, including those without an outcome.
    """
    gold_fit = GoldFit.fit_before(labelled_df, test_period.start)
    gold_df = gold_fit.transform(labelled_df.filter(has_label()), [LABEL])
    return (
        gold_fit,
        gold_df.filter(col(DATE_COL) < test_period.start),
        gold_df.filter(test_period.holds()),
    )


def train(labelled_df: DataFrame, cutoff: date, model_path: str) -> None:
    """Fit the feature transformer and the model on snapshots before ``cutoff``, and save both."""
    gold_fit, train_df, _ = prepare_train_test_split(
        labelled_df, Period(cutoff, date.max)
    )
    spark = labelled_df.sparkSession
    run_in_parallel(
        spark,
        lambda: gold_fit.save(f"{model_path}/fit"),
        lambda: RiskModel.fit(train_df).save(spark, model_path),
    )


def is_trained(spark: SparkSession, model_path: str) -> bool:
    """Return whether ``train`` has finished writing all of the model's tables."""
    tables = ["weights", "effects", "fit/quantiles", "fit/vocabulary"]
    return all(is_complete(spark, f"{model_path}/{table}") for table in tables)


def score(
    silver_df: DataFrame, model_path: str, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Predict each key's probability of default with a saved model, averaged over the key's rows.

    ``keep_cols`` lists pass-through columns that have one value per key, such as the label.
    """
    gold_fit, model = _load_model(silver_df.sparkSession, model_path)
    return _score_keys(
        gold_fit.transform(drop_null_keys(silver_df), keep_cols), model, keep_cols
    )


def explain(
    silver_df: DataFrame, model_path: str, max_reasons: int = MAX_REASONS
) -> DataFrame:
    """Return the features that raise each key's log-odds of default most above the baseline.

    The model is additive, so the contributions are exact. Category codes are decoded into
    ``category``, which is null for an unknown code. A key with no positive contribution gets a
    single row with null reason columns.
    """
    gold_fit, model = _load_model(silver_df.sparkSession, model_path)
    contributions = array(
        *(
            struct(avg(contribution), lit(feature), F.max(feature).cast("double"))
            for feature, contribution in model.contributions().items()
        )
    ).cast(
        "array<struct<contribution: double, feature_name: string, feature_value: double>>"
    )
    adverse_reasons = F.filter(
        sort_array(contributions, asc=False), lambda reason: reason.contribution > 0
    )
    reasons_df = (
        model.prepare(gold_fit.transform(drop_null_keys(silver_df)))
        .groupBy(*KEY_COLS)
        .agg(
            avg(model.probability()).alias(PROBABILITY_COL),
            F.slice(adverse_reasons, 1, max_reasons).alias("top"),
        )
        .select(
            *KEY_COLS, PROBABILITY_COL, posexplode_outer("top").alias("place", "reason")
        )
        .select(
            *KEY_COLS,
            PROBABILITY_COL,
            (col("place") + 1).alias("reason_rank"),
            "reason.*",
        )
    )
    join_keys = ["feature_name", "feature_value"]
    categories_df = gold_fit.vocabulary.select(
        concat("column_name", lit("_idx")), col("code").cast("double"), "category"
    )
    decoded_df = LookupTable(
        categories_df.toDF(*join_keys, "category"), join_keys
    ).join(reasons_df)
    return decoded_df.select(
        *KEY_COLS,
        PROBABILITY_COL,
        "reason_rank",
        *join_keys,
        "category",
        "contribution",
    )


def backtest(
    labelled_df: DataFrame, periods: Sequence[Period], scores_path: str
) -> DataFrame:
    """Run a walk-forward backtest: retrain before each period, write its scores, return metrics."""
    spark = labelled_df.sparkSession

    def score_period(period: Period) -> DataFrame:
        _, train_df, test_df = prepare_train_test_split(labelled_df, period)
        scored_df = _score_keys(test_df, RiskModel.fit(train_df), [LABEL])
        return scored_df.select(lit(period.start).alias("quarter_start"), "*")

    scores_df = write_parquet(
        union_by_name(map_in_parallel(spark, score_period, periods)), scores_path
    )

    is_default = col(LABEL) == 1
    cases_df = labelled_df.filter(has_label()).select(*KEY_COLS, LABEL).distinct()
    period_counts = [
        struct(
            lit(period.start).alias("quarter_start"),
            count_if(col(DATE_COL) < period.start).alias("train_cases"),
            count_if((col(DATE_COL) < period.start) & is_default).alias(
                "train_defaults"
            ),
            count_if(period.holds()).alias("test_cases"),
            count_if(period.holds() & is_default).alias("test_defaults"),
        )
        for period in periods
    ]
    counts_df = cases_df.agg(array(*period_counts).alias("periods")).select(
        inline("periods")
    )
    has_both_classes = col("train_defaults").between(1, col("train_cases") - 1)
    return (
        counts_df.join(
            compute_auc_and_brier(scores_df, ["quarter_start"]), "quarter_start", "left"
        )
        .withColumns(
            {name: when(has_both_classes, col(name)) for name in ["auc", "brier"]}
        )
        .drop("train_defaults")
    )


def _score_keys(
    gold_df: DataFrame, model: RiskModel, keep_cols: Sequence[str]
) -> DataFrame:
    probability = avg(model.probability()).alias(PROBABILITY_COL)
    return model.prepare(gold_df).groupBy(*KEY_COLS, *keep_cols).agg(probability)


def _load_model(spark: SparkSession, model_path: str) -> tuple[GoldFit, RiskModel]:
    gold_fit, model = run_in_parallel(
        spark,
        lambda: GoldFit.load(spark, f"{model_path}/fit"),
        lambda: RiskModel.load(spark, model_path),
    )
    return gold_fit, model
