"""Jobs that train models on flight data."""

import logging
import uuid

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from skyledger.functions.flight import is_cancelled, is_delayed
from skyledger.functions.measures import all_not_null
from skyledger.models import clustering, forecasting, regression, risk
from skyledger.schemas import FLIGHT_KEY
from skyledger.sources.tables import read_table
from skyledger.storage.folders import resolve_output_folder
from skyledger.storage.plain import publish

log = logging.getLogger(__name__)


def predict_departure_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a departure delay classifier and score the most recent 20% of dates.

    Training uses only schedule features and earlier dates, so the logged metrics reflect expected
    performance on future flights. Scores come from the saved model.
    """
    return _train_and_score(
        _read_labeled_departures(spark, data_dir), "is_delayed", output_dir
    )


def predict_cancellation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a cancellation classifier and score the most recent 20% of dates.

    The minority class is not oversampled, so the probabilities need no correction.
    """
    flights = read_table(spark, data_dir, "flights").where(col("cancelled").isin(0, 1))
    flights = flights.withColumn("is_cancelled", is_cancelled())
    return _train_and_score(flights, "is_cancelled", output_dir)


def explain_delay_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how airline, airport, hour, weekday, season and distance affect delay predictions.

    Unlike a single-factor report, this controls for the airports and hours an airline serves.
    """
    train_df, test_df = risk.split_by_date(_read_labeled_departures(spark, data_dir))
    return risk.explain(test_df, risk.train(train_df, "is_delayed"))


def fit_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay and distance for each airline.

    A negative ``per_1000_miles`` is the time that the airline makes up in the air.
    """
    return regression.fit_arrival_delay(read_table(spark, data_dir, "flights"))


def cluster_airports(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Group airports into four clusters by delays, cancellations and long-haul share.

    This lets an airport be compared with its peers. Airports with under 30 departures are excluded.
    """
    return clustering.cluster_airports(
        read_table(spark, data_dir, "flights"), seed=seed
    )


def forecast_airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each airport's delayed departure forecast against the last four weeks of actuals.

    The forecast uses only earlier dates, so the difference is its out-of-sample error.
    """
    return forecasting.backtest(read_table(spark, data_dir, "flights"))


def _read_labeled_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    flights = read_table(spark, data_dir, "flights").where(
        all_not_null("departure_delay")
    )
    return flights.withColumn("is_delayed", is_delayed())


def _train_and_score(
    flights: DataFrame, outcome: str, output_dir: str | None
) -> DataFrame:
    """Train and save a model, then write and evaluate its predictions for the held-out dates."""
    base_dir = (
        f"{resolve_output_folder(flights.sparkSession, output_dir)}/risk/{outcome}"
    )
    model_path = f"{base_dir}/models/{uuid.uuid4().hex}"
    train_df, test_df = risk.split_by_date(flights)
    risk.train(train_df, outcome).save(model_path)
    scored = risk.score(test_df, PipelineModel.load(model_path))
    scored = scored.select(*FLIGHT_KEY, "departure_hour", outcome, "probability")
    scored = publish(scored, f"{base_dir}/scores")
    log.info(
        "Model %s on the held-out dates: %s", model_path, risk.evaluate(scored, outcome)
    )
    return scored
