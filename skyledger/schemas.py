"""Column names and types of the input tables."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


FLIGHT_TYPES = {
    "flight_date": DateType(),
    "day_of_week": IntegerType(),
    "airline": StringType(),
    "flight_number": LongType(),
    "tail_number": StringType(),
    "origin_airport": StringType(),
    "destination_airport": StringType(),
    "departure_delay": IntegerType(),
    "distance": DoubleType(),
    "arrival_delay": IntegerType(),
    "diverted": IntegerType(),
    "cancelled": IntegerType(),
    "cancellation_reason": StringType(),
    "air_system_delay": IntegerType(),
    "security_delay": IntegerType(),
    "airline_delay": IntegerType(),
    "late_aircraft_delay": IntegerType(),
    "weather_delay": IntegerType(),
    "departure_hour": IntegerType(),
    "arrival_hour": IntegerType(),
}
FLIGHT_COLUMNS = list(FLIGHT_TYPES)
NUMERIC_COLUMNS = [
    name for name, dtype in FLIGHT_TYPES.items() if isinstance(dtype, NumericType)
]

# Numeric CSV columns are parsed as doubles to avoid truncating or losing values.
PARSED_FLIGHT_TYPES = FLIGHT_TYPES | dict.fromkeys(NUMERIC_COLUMNS, DoubleType())

# Natural key of a flight. The export may contain null or duplicate keys.
FLIGHT_KEY = ["flight_date", "airline", "flight_number", "origin_airport"]
ROUTE_KEY = ["origin_airport", "destination_airport"]

# Each cause has a column of delay minutes named <cause>_delay.
DELAY_CAUSES = ["air_system", "security", "airline", "late_aircraft", "weather"]

# Documented cancellation_reason codes.
CANCELLATION_REASONS = {
    "A": "airline",
    "B": "weather",
    "C": "air_system",
    "D": "security",
}

# Mappings from column name to CSV header name.
FLIGHT_HEADER = {name: name.upper() for name in FLIGHT_COLUMNS} | {
    "flight_date": "DATE"
}
AIRLINE_HEADER = {"iata_code": "IATA CODE", "airline": "AIRLINE"}
AIRPORT_HEADER = {
    "iata_code": "IATA CODE",
    "airport": "Airport",
    "city": "City",
    "latitude": "Latitude",
    "longitude": "Longitude",
}

TABLE_SCHEMAS = {
    "flights": build_schema(**FLIGHT_TYPES),
    "flights_text": build_schema(**dict.fromkeys(FLIGHT_COLUMNS, StringType())),
    "stored_flights": build_schema(id=LongType(), **FLIGHT_TYPES),
    "flight_updates": build_schema(
        update_id=LongType(),
        kind=StringType(),
        event_at=TimestampType(),
        sent_at=TimestampType(),
        **FLIGHT_TYPES,
    ),
    "flight_files": build_schema(
        file_id=LongType(),
        file_name=StringType(),
        delivered_at=TimestampType(),
        csv_bytes=BinaryType(),
    ),
    "flight_export": build_schema(
        piece_id=LongType(), file_id=LongType(), csv_bytes=BinaryType()
    ),
    "lookup_files": build_schema(file_name=StringType(), csv_bytes=BinaryType()),
    "airlines": build_schema(iata_code=StringType(), airline=StringType()),
    "airports": build_schema(
        iata_code=StringType(),
        airport=StringType(),
        city=StringType(),
        latitude=DoubleType(),
        longitude=DoubleType(),
    ),
}
