"""Imputation models that predict income and credit rating from a snapshot's other columns.

A key with several rows gets the prediction for one of them, never the mean. The row count can
depend on the target column itself, so averaging would cause target leakage.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    exp,
    get,
    greatest,
    lit,
    log,
    struct,
    when,
)

from lendloom.features.imputation import known_income
from lendloom.functions import built_once
from lendloom.layouts import CUSTOMER_COL, DATE_COL, KEY_COLS
from lendloom.models.terms import (
    assemble_features,
    target_encoding_terms,
    gap_free,
    clamp,
    signed_log,
)
from lendloom.operators.effects import TargetEncoder
from lendloom.operators.rows import with_all
from lendloom.plans.cleaning import (
    FINANCIAL_DEFAULTS,
    FINANCIAL_PARSERS,
    drop_null_keys,
)
from lendloom.sources.scratch import checkpoint, stage

# A rating becomes a class only if it covers at least 1 / MAX_RATING_CLASSES of the training rows.
MAX_RATING_CLASSES = 100

# Predictors of income. Salary must come first, as _income_features relies on its position.
_INCOME_PREDICTORS = [
    "monthly_inhand_salary",
    "monthly_balance",
    "amount_invested_monthly",
    "total_emi_per_month",
    "outstanding_debt",
    "total_loan_amount",
    "interest_rate",
    "age",
]
_RATING_BEHAVIOUR_COLUMNS = ["payment_of_min_amount", "payment_behaviour"]

# Log-income residuals above this threshold are penalised linearly instead of quadratically.
_HUBER_DELTA = 0.1
_IRLS_ITERATIONS = 4


def estimate_incomes(silver_df: DataFrame, cutoff: date) -> DataFrame:
    """Fit a log-income regression on snapshots before ``cutoff`` and predict the remaining keys.

    Huber loss is minimised by iteratively reweighted least squares (IRLS), so outliers carry little
    weight and each iteration is a single pass over the data.
    """
    valid_df = with_all(drop_null_keys(silver_df), ["annual_income"])
    # Silver uses 0 or -1 as a sentinel for missing values.
    predictors = [
        signed_log(when(col(name) > 0, col(name))).alias(name)
        for name in _INCOME_PREDICTORS
    ]
    staged_df = stage(
        valid_df.select(
            *KEY_COLS, "occupation", known_income().alias("income"), *predictors
        )
    )
    is_training_row = (col(DATE_COL) < cutoff) & col("income").isNotNull()
    labelled_df = staged_df.filter(is_training_row).withColumn("label", log("income"))
    encoder = TargetEncoder.fit(
        labelled_df, ["occupation"], [col("label")], CUSTOMER_COL
    )
    train_df = checkpoint(
        encoder.add_to(labelled_df, CUSTOMER_COL).select("label", _income_features())
    )
    scoring_df = encoder.add_to(staged_df.filter(col(DATE_COL) >= cutoff))
    scoring_df = scoring_df.select(*KEY_COLS, "income", _income_features())

    min_label, max_label = train_df.agg(F.min("label"), F.max("label")).first()
    prediction = lit(min_label).cast("double")
    if min_label is not None and min_label < max_label:
        regression = LinearRegression(
            solver="normal", regParam=1e-6, weightCol="weight"
        )
        model = regression.fit(train_df.withColumn("weight", lit(1.0)))
        clipped_residual = greatest(
            F.abs(col("label") - col("prediction")), lit(_HUBER_DELTA)
        )
        for _ in range(_IRLS_ITERATIONS):
            weight = (_HUBER_DELTA / clipped_residual).alias("weight")
            model = regression.fit(
                model.transform(train_df).select("label", "features", weight)
            )
        scoring_df = model.transform(scoring_df)
        prediction = clamp("prediction", min_label, max_label)
    return scoring_df.groupBy(*KEY_COLS).agg(
        F.max("income").alias("known_income"),
        F.max(exp(prediction)).alias("predicted_income"),
    )


def estimate_ratings(financials_df: DataFrame, cutoff: date) -> DataFrame:
    """Fit a rating classifier on cleaned financials before ``cutoff`` and predict the rest."""
    predictors = [signed_log(name).alias(name) for name in FINANCIAL_PARSERS]
    staged_df = stage(
        drop_null_keys(financials_df).select(
            *KEY_COLS, "credit_mix", *_RATING_BEHAVIOUR_COLUMNS, *predictors
        )
    )
    classes = _get_rating_classes(staged_df.filter(col(DATE_COL) < cutoff))
    class_array = lit(classes).cast("array<string>")
    class_position = array_position(class_array, col("credit_mix"))
    staged_df = staged_df.withColumn(
        "label", when(class_position > 0, class_position - 1).cast("int")
    )
    scoring_df = staged_df.filter(col(DATE_COL) >= cutoff)

    confidence = lit(1.0 if classes else None).cast("double")
    predicted_index = lit(0)
    if len(classes) > 1:
        labelled_df = with_all(staged_df.filter(col(DATE_COL) < cutoff), ["label"])
        one_hot_targets = [(col("label") == n).cast("int") for n in range(len(classes))]
        encoder = TargetEncoder.fit(
            labelled_df, _RATING_BEHAVIOUR_COLUMNS, one_hot_targets, CUSTOMER_COL
        )
        features = _rating_features(len(classes))
        train_df = checkpoint(
            encoder.add_to(labelled_df, CUSTOMER_COL).select("label", features)
        )
        model = LogisticRegression(regParam=0.001, tol=1e-5).fit(train_df)
        scoring_df = model.transform(
            encoder.add_to(scoring_df).select(*KEY_COLS, "label", features)
        )
        confidence = array_max(vector_to_array("probability"))
        predicted_index = col("prediction").cast("int")
    predictions_df = scoring_df.select(
        *KEY_COLS,
        "label",
        confidence.alias("confidence"),
        predicted_index.alias("choice"),
    )
    top_prediction = F.max(struct("confidence", "choice"))
    return predictions_df.groupBy(*KEY_COLS).agg(
        get(class_array, F.min("label")).alias("known_mix"),
        get(class_array, top_prediction["choice"]).alias("predicted_mix"),
        top_prediction["confidence"].alias("confidence"),
    )


@built_once
def _income_features() -> Column:
    salary_terms, *other_groups = (
        list(gap_free(name).values()) for name in _INCOME_PREDICTORS
    )
    other_terms = [term for terms in other_groups for term in terms]
    other_terms += target_encoding_terms(["occupation"]).values()
    # Salary almost determines income, so add interaction terms for rows where it is missing.
    _, is_salary_missing = salary_terms
    return assemble_features(
        [
            *salary_terms,
            *other_terms,
            *(term * is_salary_missing for term in other_terms),
        ]
    )


@built_once
def _rating_features(classes: int) -> Column:
    term_groups = [
        *map(gap_free, FINANCIAL_PARSERS),
        target_encoding_terms(_RATING_BEHAVIOUR_COLUMNS, classes),
    ]
    return assemble_features(term for terms in term_groups for term in terms.values())


def _get_rating_classes(df: DataFrame) -> list[str]:
    """Return the frequent ratings in lexicographic order, at most ``MAX_RATING_CLASSES`` in all."""
    is_frequent = col("count") * MAX_RATING_CLASSES >= df.agg(count("*")).scalar()
    is_known = col("credit_mix") != FINANCIAL_DEFAULTS["credit_mix"]
    frequent_df = df.filter(is_known).groupBy("credit_mix").count().filter(is_frequent)
    return sorted(row.credit_mix for row in frequent_df.collect())
