"""Loan application scoring with point-in-time customer features from before the origination month."""

from __future__ import annotations

from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_sort,
    broadcast,
    col,
    collect_list,
    count,
    create_map,
    date_sub,
    explode,
    get,
    last_day,
    lit,
    map_from_arrays,
    struct,
    when,
)

from lendloom.features.outcomes import OBSERVATION_MONTHS
from lendloom.functions.dates import month_start
from lendloom.functions.features import flag
from lendloom.layouts import CUSTOMER_COL, DATE_COL, KEY_COLS, MONTH_COL
from lendloom.models.logistic import RiskModel
from lendloom.operators.aggregates import get_max_row_per_key
from lendloom.operators.joins import join_as_of
from lendloom.operators.quantiles import Quantiles
from lendloom.operators.rows import with_all
from lendloom.plans.cleaning import drop_null_keys, read_loans
from lendloom.plans.gold import CATEGORIES, CODE_COLUMNS, GOLD_COLUMN_TYPES
from lendloom.plans.labels import LABEL, has_label
from lendloom.sources.files import read_parquet, write_parquet
from lendloom.sources.scratch import create_small_df, stage

FEATURE_COLS = [name for name in GOLD_COLUMN_TYPES if name not in KEY_COLS]

_PROBABILITY_COL = "overdue_probability"
_FEATURE_KEY_COLS = [CUSTOMER_COL, "feature_date"]
_MIN_EFFECT = 1e-6


def build_loan_applications(raw_loans: DataFrame) -> DataFrame:
    """Return each loan's start date, its customer at origination, and whether it became overdue.

    The observation window runs to the end of the sixth month after the origination month. The
    outcome is null until the loan data reaches that month.
    """
    snapshots = with_all(read_loans(raw_loans), ["loan_id", DATE_COL])
    first_snapshot = F.min(struct(DATE_COL, col(CUSTOMER_COL).isNull(), CUSTOMER_COL))
    loans = snapshots.groupBy("loan_id").agg(
        first_snapshot[CUSTOMER_COL].alias(CUSTOMER_COL),
        F.min(DATE_COL).alias("start_date"),
        F.min(when(col("overdue_amt") > 0, col(DATE_COL))).alias("first_overdue"),
    )
    window_end_month = add_months(month_start("start_date"), OBSERVATION_MONTHS)
    is_complete = window_end_month <= snapshots.agg(F.max(DATE_COL)).scalar()
    outcome = when(
        is_complete, flag(col("first_overdue") <= last_day(window_end_month))
    )
    return loans.select(
        "loan_id", CUSTOMER_COL, "start_date", outcome.alias("fell_overdue")
    )


def with_point_in_time_features(loans: DataFrame, gold: DataFrame) -> DataFrame:
    """Join each loan to its customer's latest features, and their date, from before its start month.

    ``gold`` must be the point-in-time gold table, including its ``CATEGORIES`` columns. Category
    codes change from month to month, so the model uses the category values instead.
    """
    features_df = get_max_row_per_key(
        _replace_codes_with_categories(drop_null_keys(gold)), KEY_COLS
    ).withColumnRenamed(DATE_COL, "feature_date")
    events_df = stage(loans.withColumn("eve", date_sub(month_start("start_date"), 1)))
    return stage(
        join_as_of(events_df, features_df, CUSTOMER_COL, "eve", "feature_date")
    )


def get_training_cutoff(scoring_start: date) -> date:
    """Return the exclusive start-date cutoff for loans fully observed before the first scoring month."""
    year, month = divmod(
        12 * scoring_start.year + scoring_start.month - 1 - OBSERVATION_MONTHS, 12
    )
    return date(year, month + 1, 1)


class ApplicationModel(NamedTuple):
    """Risk model for loans with features, plus a fallback overdue rate for loans without them."""

    risk: RiskModel
    blind_rate: float

    @classmethod
    def fit(cls, loans: DataFrame, scoring_start: date) -> ApplicationModel:
        """Train on loans from ``with_point_in_time_features`` that started before the training cutoff."""
        train_df = loans.filter(col("start_date") < get_training_cutoff(scoring_start))
        train_df = train_df.withColumn(LABEL, col("fell_overdue")).filter(has_label())
        num_overdue, num_featureless = (
            train_df.filter("feature_date IS NULL")
            .agg(F.sum(LABEL), count("*"))
            .first()
        )
        fallback_rate = ((num_overdue or 0) + 0.5) / (num_featureless + 1)
        return cls(
            RiskModel.fit(train_df.filter("feature_date IS NOT NULL")), fallback_rate
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ApplicationModel:
        """Load a model written by ``save``."""
        return cls(
            RiskModel.load(spark, path),
            *read_parquet(spark, f"{path}/blind_rate").first(),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the risk model's tables and the fallback rate (``blind_rate``) under ``path``."""
        self.risk.save(spark, path)
        write_parquet(
            create_small_df(spark, [(self.blind_rate,)], "rate double"),
            f"{path}/blind_rate",
        )

    def score(self, loans: DataFrame, scoring_start: date) -> DataFrame:
        """Predict the overdue probability of loans started in or after the month of ``scoring_start``."""
        scoring_df = loans.filter(col("start_date") >= scoring_start.replace(day=1))
        model_probability = when(
            col("feature_date").isNotNull(), self.risk.probability()
        )
        probability = model_probability.otherwise(self.blind_rate).alias(
            _PROBABILITY_COL
        )
        output_cols = [
            "loan_id",
            CUSTOMER_COL,
            "start_date",
            "feature_date",
            "fell_overdue",
        ]
        return self.risk.prepare(scoring_df).select(*output_cols, probability)

    def explain(
        self,
        scored: DataFrame,
        gold: DataFrame,
        vocabulary: DataFrame,
        medians: Quantiles,
        num_reasons: int = 3,
    ) -> DataFrame:
        """Rank the ``num_reasons`` features that most increase each scored loan's probability.

        A feature's ``effect`` is the drop in probability when that feature alone is replaced with
        its baseline in all of the loan's gold rows. The baseline is the median, or the most frequent
        category in that month's ``vocabulary``. Ties are broken by feature name, and ranks with no
        contributing feature contain nulls.
        """
        baselines = {
            name: 0.0 if name in CODE_COLUMNS else medians.value(name, 50)
            for name in FEATURE_COLS
        }
        modes_df = (
            vocabulary.filter("code = 0")
            .groupBy(MONTH_COL)
            .pivot("column_name", CATEGORIES)
        )
        modes_df = modes_df.agg(F.max("category")).toDF(
            MONTH_COL, *(f"_{name}" for name in CODE_COLUMNS)
        )
        features_df = gold.withColumnRenamed(DATE_COL, "feature_date").join(
            scored, _FEATURE_KEY_COLS, "left_semi"
        )
        features_df = stage(
            features_df.withColumn(MONTH_COL, month_start("feature_date"))
        )
        feature_values = create_map(
            *(x for n in FEATURE_COLS for x in (lit(n), F.max(n).cast("double")))
        )
        feature_values = features_df.groupBy(_FEATURE_KEY_COLS).agg(
            feature_values.alias("values")
        )

        # The modes table has one row per month, so it is small enough to broadcast.
        ablated_df = _replace_codes_with_categories(features_df).join(
            broadcast(modes_df), MONTH_COL, "left"
        )
        ablated_df = ablated_df.withColumn("feature_name", explode(lit(FEATURE_COLS)))
        replacements = {}
        for name, dtype in ablated_df.select(FEATURE_COLS).dtypes:
            baseline = (
                col(f"_{name}") if name in CODE_COLUMNS else lit(baselines[name])
            ).cast(dtype)
            replacements[name] = when(col("feature_name") == name, baseline).otherwise(
                col(name)
            )
        ablation_keys = [*_FEATURE_KEY_COLS, "feature_name"]
        ablated_df = get_max_row_per_key(
            ablated_df.withColumns(replacements).select(*ablation_keys, *FEATURE_COLS),
            ablation_keys,
        )
        ablated_score = struct(self.risk.probability().alias("without"), "feature_name")
        top_reasons = F.slice(
            array_sort(collect_list(ablated_score)), 1, num_reasons
        ).alias("strongest")
        top_reasons = (
            self.risk.prepare(ablated_df)
            .groupBy(_FEATURE_KEY_COLS)
            .agg(top_reasons)
            .join(feature_values, _FEATURE_KEY_COLS)
        )

        ranked_df = scored.join(top_reasons, _FEATURE_KEY_COLS, "left")
        ranked_df = ranked_df.withColumn(
            "reason_rank", explode(lit(list(range(1, num_reasons + 1))))
        )
        reason = get("strongest", col("reason_rank") - 1)
        effect = col(_PROBABILITY_COL) - reason["without"]
        name = when(effect > _MIN_EFFECT, reason["feature_name"])
        baselines = map_from_arrays(lit(FEATURE_COLS), lit(list(baselines.values())))
        return ranked_df.select(
            *["loan_id", "reason_rank", *_FEATURE_KEY_COLS, _PROBABILITY_COL],
            name.alias("feature_name"),
            col("values")[name].alias("feature_value"),
            baselines[name].alias("typical_value"),
            when(name.isNotNull(), effect).alias("effect"),
        )


def _replace_codes_with_categories(gold: DataFrame) -> DataFrame:
    return gold.withColumns(dict(zip(CODE_COLUMNS, map(col, CATEGORIES)))).drop(
        *CATEGORIES
    )
