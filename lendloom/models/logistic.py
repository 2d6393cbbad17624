"""Logistic regression models of default, each saved as a small table of weights."""

from __future__ import annotations

import math
from collections import defaultdict
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import exp, lit

from lendloom.layouts import CUSTOMER_COL
from lendloom.models.terms import (
    all_risk_terms,
    fit_target_encoder,
    get_source_feature,
    scorecard_terms,
    stage_terms,
    with_target_encodings,
)
from lendloom.operators.effects import TargetEncoder
from lendloom.operators.regression import fit_logistic
from lendloom.plans.gold import CODE_COLUMNS
from lendloom.plans.labels import LABEL
from lendloom.session import run_in_parallel
from lendloom.sources.files import write_parquet
from lendloom.sources.scratch import create_small_df

# The scorecard minimises the mean logistic loss plus this factor times the sum of squared weights.
SCORECARD_L2_PENALTY = 0.0005

# The risk model's regularisation is a prior equivalent to a fixed number of rows, so it weakens as
# the training set grows. A small extra L2 penalty keeps the weight of a constant term well defined.
PRIOR_ROWS = 100
_MIN_L2_PENALTY = 1e-8
_RISK_FIT_TOLERANCE = 1e-5

_BASE_TERM = "base"
_SCORECARD_SCHEMA = "term string, weight double, train_rows bigint"
_WEIGHTS_SCHEMA = "term string, weight double, mean double"


def fit_scorecard(train_df: DataFrame) -> DataFrame:
    """Fit the scorecard's intercept and term weights; all are null unless both classes occur."""
    terms = scorecard_terms()
    fit = fit_logistic(stage_terms(train_df, terms, [LABEL]), SCORECARD_L2_PENALTY)
    weights = [fit.intercept, *(fit.weights or [None] * len(terms))]
    rows = [
        (term, weight, fit.rows) for term, weight in zip(["intercept", *terms], weights)
    ]
    return create_small_df(train_df.sparkSession, rows, _SCORECARD_SCHEMA)


@dataclass(frozen=True)
class RiskModel:
    """An additive model of the log-odds of default: a baseline plus one contribution per feature.

    ``base`` is the log-odds of the average training snapshot. ``weights`` maps each term to its
    weight and its training mean. A categorical column has a single weight, which scales the target
    encodings (``effects``) of all its categories.
    """

    base: float
    weights: dict[str, tuple[float, float]]
    effects: TargetEncoder

    @classmethod
    def fit(cls, train_df: DataFrame) -> RiskModel:
        """Fit on labelled gold rows. Unless both classes occur, predict the smoothed base rate."""
        encoder = fit_target_encoder(train_df)
        encoded_df = with_target_encodings(train_df, encoder, CUSTOMER_COL)
        terms_df = stage_terms(encoded_df, all_risk_terms(), [LABEL])
        fit = fit_logistic(terms_df, _MIN_L2_PENALTY, PRIOR_ROWS, _RISK_FIT_TOLERANCE)
        if fit.weights is None:
            odds = (fit.positives + 0.5) / (fit.rows - fit.positives + 0.5)
            return cls(math.log(odds), {}, encoder)
        weights = dict(zip(all_risk_terms(), zip(fit.weights, fit.means)))
        base = fit.intercept + sum(weight * mean for weight, mean in weights.values())
        return cls(base, weights, encoder)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RiskModel:
        """Load a model written by ``save``."""
        rows, encoder = run_in_parallel(
            spark,
            lambda: spark.read.schema(_WEIGHTS_SCHEMA)
            .parquet(f"{path}/weights")
            .collect(),
            lambda: TargetEncoder.load(spark, f"{path}/effects", CODE_COLUMNS),
        )
        weights = {term: (weight, mean) for term, weight, mean in rows}
        return cls(weights.pop(_BASE_TERM)[0], dict(sorted(weights.items())), encoder)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the ``effects`` table and the ``weights`` table, which has one row per term."""
        rows = [
            (_BASE_TERM, self.base, None),
            *((term, *params) for term, params in self.weights.items()),
        ]
        run_in_parallel(
            spark,
            lambda: self.effects.save(f"{path}/effects"),
            lambda: write_parquet(
                create_small_df(spark, rows, _WEIGHTS_SCHEMA), f"{path}/weights"
            ),
        )

    def prepare(self, gold_df: DataFrame) -> DataFrame:
        """Add the target encoding columns that ``probability`` and ``contributions`` require."""
        return with_target_encodings(gold_df, self.effects)

    def contributions(self) -> dict[str, Column]:
        """Return each gold feature's contribution to the log-odds, relative to the baseline."""
        return {
            feature: effect - mean_effect
            for feature, (effect, mean_effect) in self._shares.items()
        }

    def probability(self) -> Column:
        """Return the probability of default as an expression over the output of ``prepare``."""
        intercept = self.base - sum(
            mean_effect for _, mean_effect in self._shares.values()
        )
        log_odds = sum((effect for effect, _ in self._shares.values()), lit(intercept))
        return 1 / (1 + exp(-log_odds))

    @cached_property
    def _shares(self) -> dict[str, tuple[Column, float]]:
        """Map each feature to its effect on the log-odds and that effect's training mean."""
        terms = all_risk_terms()
        effects_by_feature = defaultdict(list)
        for term, (weight, mean) in self.weights.items():
            effects_by_feature[get_source_feature(term)].append(
                (terms[term] * weight, weight * mean)
            )
        return {
            feature: (
                reduce(add, (effect for effect, _ in term_effects)),
                sum(mean_effect for _, mean_effect in term_effects),
            )
            for feature, term_effects in effects_by_feature.items()
        }
