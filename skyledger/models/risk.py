"""Predicts the probability of a flight outcome, such as a delay, from schedule data.

The model is a logistic regression on categorical factors that are all known before the day of the
flight. Flights with identical factors and outcome are aggregated into one weighted training row,
so the input is read once and the cost per iteration does not grow with the number of flights.
"""

import math
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    date_from_unix_date,
    dayname,
    desc,
    expr,
    floor,
    get,
    grouping,
    least,
    lit,
    month,
    struct,
    unix_date,
    when,
)

from skyledger.functions.flight import has_valid_distance
from skyledger.functions.measures import all_not_null, percentage
from skyledger.storage.folders import materialize, short_lived_scratch

FACTORS = ["airline", "airport", "time_of_day", "weekday", "season", "distance"]
SEASONS = ["winter", "spring", "summer", "autumn"]
DISTANCE_BAND_MILES = 500
LONGEST_BAND_MILES = 3_000

# Prior standard deviation of each coefficient, in log-odds. It shrinks the coefficients of rare
# factor values towards zero and barely affects those of common values.
PRIOR_SPREAD = 0.25

NUM_HASH_FEATURES = 2**15

# Convergence tolerance on the relative change in loss. Reaching the iteration limit is an error.
TOLERANCE = 1e-8
MAX_ITERATIONS = 5_000

SCORE_BINS = 10_000

_FACTOR_COLUMNS = [f"factor_{name}" for name in FACTORS]


class EvaluationMetrics(NamedTuple):
    """Metrics comparing predicted probabilities with actual outcomes. Undefined metrics are NaN."""

    flights: int
    true_share: float
    mean_probability: float
    area_under_roc: float
    brier_score: float


def split_by_date(
    flights: DataFrame, holdout_divisor: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test), holding out the latest ``1 / holdout_divisor`` of distinct dates.

    The number of held-out dates is rounded up.
    """
    day = unix_date("flight_date")
    dated = flights.where(all_not_null("flight_date"))
    cutoff_expr = expr(
        f"percentile_disc(1 / {holdout_divisor}) WITHIN GROUP (ORDER BY day DESC)"
    )
    cutoff_day = dated.select(day.alias("day")).distinct().agg(cutoff_expr).first()[0]
    is_held_out = col("flight_date") >= date_from_unix_date(lit(int(cutoff_day or 0)))
    return dated.where(~is_held_out), dated.where(is_held_out)


@short_lived_scratch()
def train(flights: DataFrame, outcome: str) -> PipelineModel:
    """Train a model of the probability that the boolean column ``outcome`` is true."""
    spark = flights.sparkSession
    label = col(outcome).cast("double").alias("label")
    counts = _with_factors(flights).groupBy(*_FACTOR_COLUMNS, label).count()
    # One pseudo-observation per class, with null factors, keeps probabilities away from 0 and 1.
    prior = spark.range(0, 2, 1, 1).selectExpr("double(id) AS label", "1L AS count")
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES, inputCols=_FACTOR_COLUMNS, outputCol="features"
    )
    hashed = hasher.transform(counts.unionByName(prior, allowMissingColumns=True))
    examples = materialize(hashed.select("features", "label", "count"))
    flight_count = examples.agg(F.sum("count")).first()[0]
    regression = LogisticRegression(
        weightCol="count",
        regParam=1 / (PRIOR_SPREAD**2 * flight_count),
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    fitted = regression.fit(examples)
    if fitted.summary.totalIterations >= MAX_ITERATIONS:
        raise ArithmeticError(
            f"The fit of {outcome} did not converge in {MAX_ITERATIONS} steps"
        )
    return PipelineModel([hasher, fitted])


def score(flights: DataFrame, model: PipelineModel) -> DataFrame:
    """Add ``probability``. Null and unseen factor values do not contribute to the prediction."""
    scored = model.transform(_with_factors(flights))
    return scored.select(
        *flights.columns, vector_to_array("probability")[1].alias("probability")
    )


def evaluate(scored: DataFrame, outcome: str) -> EvaluationMetrics:
    """Compute metrics in one pass. The ROC curve is approximated with ``SCORE_BINS`` bins."""
    label = col(outcome).cast("double")
    bins = scored.groupBy(floor(col("probability") * SCORE_BINS)).agg(
        count("*"),
        F.sum(label),
        F.sum("probability"),
        F.sum((col("probability") - label) ** 2),
    )
    _, flights, positive, probability, squared_error = np.reshape(
        sorted(bins.collect()), (-1, 5)
    ).T
    negative = flights - positive
    concordant_pairs = positive @ (np.cumsum(negative) - negative / 2)
    return EvaluationMetrics(
        flights=int(flights.sum()),
        true_share=_safe_divide(positive.sum(), flights.sum()),
        mean_probability=_safe_divide(probability.sum(), flights.sum()),
        area_under_roc=_safe_divide(concordant_pairs, positive.sum() * negative.sum()),
        brier_score=_safe_divide(squared_error.sum(), flights.sum()),
    )


def explain(flights: DataFrame, model: PipelineModel) -> DataFrame:
    """Rank the factors by their contribution to the predictions for ``flights``, largest first.

    The model is additive, so a factor's exact Shapley value for a flight is its effect on that
    flight minus its mean effect. ``mean_contribution`` is the mean absolute Shapley value, in
    log-odds, and ``share_percentage`` is its share of the total across factors. Each row also
    includes the factor values that raise and lower the probability most.
    """
    # Each row of these grouping sets has one factor and nulls for the rest, so scoring it isolates
    # that factor's effect.
    factor = coalesce(
        *(when(grouping(c) == 0, f) for f, c in zip(FACTORS, _FACTOR_COLUMNS))
    )
    value_counts = (
        _with_factors(flights)
        .groupingSets([[name] for name in _FACTOR_COLUMNS], *_FACTOR_COLUMNS)
        .agg(factor.alias("factor"), count("*").alias("flights"))
    )
    effect = vector_to_array("rawPrediction")[1]
    weight = col("flights")
    factor_window = Window.partitionBy("factor")
    mean_effect = F.sum(effect * weight).over(factor_window) / F.sum(weight).over(
        factor_window
    )
    sort_key = struct("contribution", coalesce(*_FACTOR_COLUMNS).alias("value"))
    factors = materialize(
        model.transform(value_counts)
        .withColumn("contribution", effect - mean_effect)
        .groupBy("factor")
        .agg(
            (F.sum(F.abs("contribution") * weight) / F.sum(weight)).alias(
                "mean_contribution"
            ),
            F.max(sort_key).alias("riskiest"),
            F.min(sort_key).alias("safest"),
        )
    )
    total = factors.agg(F.sum("mean_contribution")).scalar()
    return factors.select(
        "factor",
        "mean_contribution",
        percentage("mean_contribution", total).alias("share_percentage"),
        col("riskiest.value").alias("riskiest_value"),
        col("riskiest.contribution").alias("riskiest_contribution"),
        col("safest.value").alias("safest_value"),
        col("safest.contribution").alias("safest_contribution"),
    ).orderBy(desc("mean_contribution"), "factor")


def _with_factors(flights: DataFrame) -> DataFrame:
    factors = {
        "airline": col("airline"),
        "airport": col("origin_airport"),
        "time_of_day": concat("departure_hour", lit(":00")),
        "weekday": dayname("flight_date"),
        "season": get(lit(SEASONS), (month("flight_date") % 12 / 3).cast("int")),
        "distance": when(has_valid_distance(), _distance_band()),
    }
    return flights.withColumns({f"factor_{name}": factors[name] for name in FACTORS})


def _distance_band() -> Column:
    miles = least("distance", lit(LONGEST_BAND_MILES))
    return concat(
        floor(miles / DISTANCE_BAND_MILES) * DISTANCE_BAND_MILES, lit("+ miles")
    )


def _safe_divide(part: float, total: float) -> float:
    return float(part / total) if total else math.nan
