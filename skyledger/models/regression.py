"""Per-airline linear regression of arrival delay on departure delay and distance."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, sqrt, var_pop, when

from skyledger.functions.flight import has_valid_distance
from skyledger.functions.measures import all_not_null

# Two predictors are treated as collinear if their squared correlation is this close to 1.
COLLINEARITY_TOLERANCE = 1e-12


def fit_arrival_delay(flights: DataFrame, min_flights: int = 30) -> DataFrame:
    """Fit a least-squares regression of arrival delay on departure delay and distance per airline.

    With two predictors, the normal equations have a closed-form solution in terms of means and
    covariances, so one aggregation fits all airlines. The coefficients and ``rmse`` are null where
    there is no unique solution, such as when an airline always flies the same distance.
    """
    is_valid = (
        all_not_null("airline", "departure_delay", "arrival_delay")
        & has_valid_distance()
    )
    x = col("departure_delay")
    z = col("distance") / 1000
    y = col("arrival_delay")
    xx = var_pop(x)
    zz = var_pop(z)
    yy = var_pop(y)
    xz = covar_pop(x, z)
    xy = covar_pop(x, y)
    zy = covar_pop(z, y)

    # Rounding error can give a constant predictor nonzero variance, so check its range as well.
    both_vary = (F.min(x) < F.max(x)) & (F.min(z) < F.max(z))
    determinant = xx * zz - xz * xz
    determinant = when(
        both_vary & (determinant > COLLINEARITY_TOLERANCE * xx * zz), determinant
    )
    delay_coef = (xy * zz - zy * xz) / determinant
    distance_coef = (zy * xx - xy * xz) / determinant
    residual_variance = yy - delay_coef * xy - distance_coef * zy
    return (
        flights.where(is_valid)
        .groupBy("airline")
        .agg(
            count("*").alias("flight_count"),
            (avg(y) - delay_coef * avg(x) - distance_coef * avg(z)).alias("intercept"),
            delay_coef.alias("per_departure_minute"),
            distance_coef.alias("per_1000_miles"),
            sqrt(when(residual_variance < 0, 0.0).otherwise(residual_variance)).alias(
                "rmse"
            ),
        )
        .where(col("flight_count") >= min_flights)
    )
