"""Airline and airport lookup tables: name enrichment and data quality checks against flights.

A lookup table may contain duplicate codes, so it is deduplicated by code before joining. Reports
join it after aggregating. That join has no hint: Spark automatically broadcasts a lookup table
whose measured size is small enough.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    lit,
    struct,
    when,
)

from skyledger.functions.flight import has_valid_route
from skyledger.functions.measures import (
    all_not_null,
    great_circle_miles,
    is_finite,
    sum_if,
)
from skyledger.operators.skew import skew_aware_join
from skyledger.schemas import ROUTE_KEY
from skyledger.storage.folders import materialize

MAX_BROADCAST_CODES = 100_000

# Maps each code column in the flights table to its lookup table.
_LOOKUP_BY_COLUMN = {
    "airline": "airlines",
    "origin_airport": "airports",
    "destination_airport": "airports",
}


def with_listed(
    report: DataFrame, code: str, listing: DataFrame, value: str, name: str
) -> DataFrame:
    """Left-join the minimum non-null ``value`` per ``code`` from ``listing`` as column ``name``.

    The ``code`` and ``name`` columns come first in the result.
    """
    lookup = listing.groupBy(col("iata_code").alias(code)).agg(F.min(value).alias(name))
    other_columns = [column for column in report.columns if column != code]
    return report.join(lookup, code, "left").select(code, name, *other_columns)


def with_airline_name(report: DataFrame, airlines: DataFrame) -> DataFrame:
    """Add ``airline_name`` by joining on ``airline``; null for unmatched codes."""
    return with_listed(report, "airline", airlines, "airline", "airline_name")


def with_airport_name(report: DataFrame, airports: DataFrame) -> DataFrame:
    """Add ``airport_name`` by joining on ``origin_airport``; null for unmatched codes."""
    return with_listed(report, "origin_airport", airports, "airport", "airport_name")


def find_orphan_codes(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find codes missing from their lookup table, with flight counts and first and last dates."""
    code_usage = _count_code_usage(flights, list(_LOOKUP_BY_COLUMN))
    orphans = code_usage.join(
        _union_lookups(airlines, airports), ["lookup", "code"], "left_anti"
    )
    return orphans.select(
        "column_name", "code", "flight_count", "first_date", "last_date"
    )


def find_duplicate_codes(
    flights: DataFrame, airlines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find duplicate lookup codes and count the flights that would fan out in a naive join."""
    lookup_counts = (
        _union_lookups(airlines, airports)
        .groupBy("lookup", "code")
        .agg(
            count("*").alias("listed_rows"),
            count_distinct("name").alias("name_count"),
            F.min("name").alias("kept_name"),
        )
    )
    code_usage = _count_code_usage(flights, ["airline", "origin_airport"])
    return (
        lookup_counts.where(col("listed_rows") > 1)
        .join(
            code_usage.select("lookup", "code", "flight_count"),
            ["lookup", "code"],
            "left",
        )
        .fillna(0, "flight_count")
        .withColumnRenamed("code", "iata_code")
    )


def resolve_airport_codes(flights: DataFrame, airports: DataFrame) -> DataFrame:
    """Map airport codes missing from the lookup table to known codes by majority vote.

    A flight number normally serves a fixed route, so its most frequent origin or destination is the
    candidate for that side. Ties prefer a known code, then the lowest code. An unknown code resolves
    only if one known code is the candidate for more than half of all its occurrences.
    """
    endpoints = flights.unpivot(["airline", "flight_number"], ROUTE_KEY, "side", "code")
    group_key = ["side", "airline", "flight_number"]
    known_codes = airports.select(
        col("iata_code").alias("code"), lit(True).alias("listed")
    )
    code_counts = (
        endpoints.where(all_not_null("code")).groupBy(*group_key, "code").count()
    )
    code_counts = materialize(
        code_counts.join(known_codes.distinct(), "code", "left").fillna(False, "listed")
    )

    sort_key = struct(-col("count"), (~col("listed")).alias("unlisted"), "code")
    candidates = (
        code_counts.where(all_not_null(*group_key))
        .groupBy(*group_key)
        .agg(F.min(sort_key).alias("usual"))
    )
    candidates = candidates.where("NOT usual.unlisted").select(
        *group_key, col("usual.code").alias("proposed")
    )
    votes = (
        code_counts.where("NOT listed")
        .join(candidates, group_key, "left")
        .groupBy("code", "proposed")
    )
    votes = votes.agg(F.sum("count").alias("votes"))
    top_candidate = F.max(when(all_not_null("proposed"), struct("votes", "proposed")))
    has_majority = 2 * top_candidate["votes"] > F.sum("votes")
    code_mapping = votes.groupBy("code").agg(
        F.sum("votes").alias("use_count"),
        when(has_majority, top_candidate["proposed"]).alias("resolved_code"),
        when(has_majority, top_candidate["votes"])
        .otherwise(0)
        .alias("supporting_uses"),
    )
    report = with_listed(
        code_mapping, "resolved_code", airports, "airport", "airport_name"
    )
    return report.select(*code_mapping.columns, "airport_name")


def with_resolved_airports(flights: DataFrame, code_mapping: DataFrame) -> DataFrame:
    """Add ``resolved_origin_airport`` and ``resolved_destination_airport``; other codes stay.

    ``resolved`` should be stored rows. If they are too many to broadcast, the hubs are salted.
    """
    resolved_codes = code_mapping.where(all_not_null("resolved_code")).select(
        "code", "resolved_code"
    )
    can_broadcast = resolved_codes.count() <= MAX_BROADCAST_CODES
    joined = flights
    for column in ROUTE_KEY:
        lookup = resolved_codes.toDF(column, f"resolved_{column}")
        if can_broadcast:
            joined = joined.join(broadcast(lookup), column, "left")
        else:
            joined = materialize(skew_aware_join(joined, lookup, [column], "left"))
    resolved_columns = [
        coalesce(f"resolved_{column}", column).alias(f"resolved_{column}")
        for column in ROUTE_KEY
    ]
    return joined.select(*flights.columns, *resolved_columns)


def check_distances(
    flights: DataFrame, airports: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Compare each route's reported distances with the great-circle distance between its airports.

    A flight is suspect if its error relative to the great-circle distance exceeds ``tolerance``. A
    few suspect flights suggest wrong units; a whole route suggests wrong lookup coordinates.
    """
    has_valid_coordinates = col("latitude").between(-90, 90) & col("longitude").between(
        -180, 180
    )
    airport_positions = airports.where(has_valid_coordinates).withColumn(
        "position", struct("latitude", "longitude")
    )
    distances = (
        flights.where(has_valid_route() & is_finite(col("distance")))
        .groupBy(*ROUTE_KEY, "distance")
        .count()
        .transform(
            with_listed, "origin_airport", airport_positions, "position", "start"
        )
        .transform(
            with_listed, "destination_airport", airport_positions, "position", "end"
        )
        .where(col("start").isNotNull() & col("end").isNotNull())
        .withColumn("great_circle_miles", great_circle_miles(col("start"), col("end")))
    )
    expected = col("great_circle_miles")
    is_suspect = F.abs(col("distance") - expected) > tolerance * expected
    return distances.groupBy(*ROUTE_KEY, "great_circle_miles").agg(
        F.sum("count").alias("flight_count"),
        (F.sum(col("distance") * col("count")) / F.sum("count")).alias("avg_distance"),
        sum_if(is_suspect, "count").alias("suspect_flights"),
    )


def _union_lookups(airlines: DataFrame, airports: DataFrame) -> DataFrame:
    combined = airlines.select(lit("airlines"), "iata_code", "airline").union(
        airports.select(lit("airports"), "iata_code", "airport")
    )
    return combined.toDF("lookup", "code", "name").where(col("code").isNotNull())


def _count_code_usage(flights: DataFrame, columns: list[str]) -> DataFrame:
    lookup_map = create_map(
        *(lit(part) for entry in _LOOKUP_BY_COLUMN.items() for part in entry)
    )
    return (
        flights.unpivot("flight_date", columns, "column_name", "code")
        .where(col("code").isNotNull())
        .groupBy("column_name", "code")
        .agg(
            count("*").alias("flight_count"),
            F.min("flight_date").alias("first_date"),
            F.max("flight_date").alias("last_date"),
        )
        .withColumn("lookup", lookup_map[col("column_name")])
    )
