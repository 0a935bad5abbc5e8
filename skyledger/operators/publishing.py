"""Publish the raw text export as a clean, month-partitioned table, accounting for every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, trunc, when

from skyledger.functions.measures import all_not_null
from skyledger.functions.parsing import parse_date
from skyledger.operators.casting import cast_flights
from skyledger.operators.enrichment import enrich
from skyledger.operators.quality import is_empty_row
from skyledger.operators.reshape import repeat_rows
from skyledger.schemas import FLIGHT_COLUMNS, ROUTE_KEY
from skyledger.storage.folders import materialize, short_lived_scratch
from skyledger.storage.plain import PlainTable, publish


@short_lived_scratch()
def publish_by_month(
    text: DataFrame, table_path: str, quarantine_path: str
) -> DataFrame:
    """Cast, enrich and publish valid rows, and quarantine invalid and duplicate rows in raw form.

    Only the month partitions present in ``text`` are overwritten. Returns counts of the rows
    written, as ``row_count`` and ``long_haul_rows`` per month and outcome.
    """
    deduplicated = materialize(
        text.groupBy(*FLIGHT_COLUMNS)
        .agg(count("*").alias("copies"))
        .withColumn("flight_month", trunc(parse_date(col("flight_date")), "month"))
        .withColumn("outcome", _first_occurrence_outcome())
    )
    is_valid = col("outcome") == "published"

    rejected = deduplicated.withColumns(
        {
            "copies": col("copies") - is_valid.cast("long"),
            "outcome": when(is_valid, "repeat").otherwise(col("outcome")),
        }
    )
    quarantined = publish(repeat_rows(rejected, "copies"), quarantine_path)

    valid = enrich(cast_flights(deduplicated.where(is_valid).drop("copies", "outcome")))
    table = PlainTable(text.sparkSession, table_path, valid.schema, "flight_month")
    months = table.partitions_of(deduplicated.where(all_not_null("flight_month")))
    table.replace(valid, partitions=months)
    published = table.read(months).withColumn("outcome", lit("published"))

    written = published.unionByName(enrich(cast_flights(quarantined)))
    return written.groupBy("flight_month", "outcome").agg(
        count("*").alias("row_count"), count_if("is_long_haul").alias("long_haul_rows")
    )


def _first_occurrence_outcome() -> Column:
    return (
        when(is_empty_row(), "empty")
        .when(isnull("flight_month"), "bad_date")
        .when(~all_not_null("airline", *ROUTE_KEY), "missing_code")
        .otherwise("published")
    )
