"""Synthetic test data, including deliberately corrupt text and files."""

import csv
import io
import math
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.schemas import (
    DELAY_CAUSES,
    FLIGHT_COLUMNS,
    FLIGHT_HEADER,
    FLIGHT_KEY,
    NUMERIC_COLUMNS,
    TABLE_SCHEMAS,
)

DAY = date(2023, 1, 30)
NOON = datetime(2024, 1, 1, 12, tzinfo=UTC)

AIRLINES = ["AA", "AA", "AA", "BB", "BB", "CC", "DD", "EE", "FF"]
AIRPORTS = ["HUB", "HUB", "HUB", "ONE", "TWO", "SIX", "TEN", "EAS", "WES"]
EDGE_CASE_CODES = [
    None,
    "",
    "aa",
    "HUB ",
    "007",
    "ELEVEN_LONG",
    "😀" * 10,
    "ｚ",
    "TENLETTERS ",
]
EDGE_CASE_NUMBERS = [
    *["12.0", " 15 ", "+7", "07", "1.2e+03", "5.", ".5", "-0", "1000.00001", "9" * 25],
    *[
        "",
        " ",
        "NA",
        "NaN",
        "Infinity",
        "12,5",
        "9:00",
        "1d",
        "0x10",
        "−3",
        "٣",
        "1\n",
        "\t1",
    ],
]
EDGE_CASE_DATES = [
    *["2024-02-29", "1500-03-01", "9999-12-31"],
    *[
        "2023-02-29",
        "0000-01-01",
        "2023-1-5",
        "2023-01-05 ",
        "2023-01-05T10:00",
        "01/05/2023",
        "",
    ],
]
EDGE_CASE_STRINGS = [
    'say "hi"',
    '"',
    "a,b",
    "two\nlines",
    "two\r\n\r\nlines",
    " padded ",
    "ñ😀",
    "\\",
]


def make_flight(**overrides) -> dict:
    """Build a flight record from default values and ``overrides``."""
    defaults = {
        "flight_date": DAY,
        "day_of_week": 1,
        "airline": "AA",
        "flight_number": 1,
        "tail_number": "T1",
        "origin_airport": "HUB",
        "destination_airport": "ONE",
        "departure_delay": 0,
        "distance": 500.0,
        "arrival_delay": 0,
        "diverted": 0,
        "cancelled": 0,
        "departure_hour": 8,
        "arrival_hour": 9,
    }
    return dict.fromkeys(FLIGHT_COLUMNS) | defaults | overrides


def make_message(
    update_id: int, kind: str, minute: float = 0, lag: float = 0, **overrides
) -> dict:
    """Build a message with an event time ``minute`` minutes after noon, sent ``lag`` minutes later."""
    event_at = NOON + timedelta(minutes=minute)
    timestamps = {"event_at": event_at, "sent_at": event_at + timedelta(minutes=lag)}
    return (
        {"update_id": update_id, "kind": kind} | timestamps | make_flight(**overrides)
    )


def make_delivery(
    file_id: int, content: bytes, file_name: str | None = None, minute: int = 0
) -> dict:
    return {
        "file_id": file_id,
        "file_name": file_name or f"flights_{file_id}.csv",
        "delivered_at": NOON + timedelta(minutes=minute),
        "csv_bytes": content,
    }


def make_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table]))


def make_df(spark, rows: list[dict], table: str = "flights") -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), TABLE_SCHEMAS[table])


def write_data_dir(data_dir: Path, **tables: list[dict]) -> str:
    """Write every table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            data_dir / f"{table}.parquet",
        )
    return str(data_dir)


class FileStreamFeed:
    """Simulate a streaming file source by appending one Parquet file at a time."""

    def __init__(self, data_dir, table="flight_updates", airlines=()):
        self.data_dir = str(data_dir)
        self.output_dir = str(data_dir / "output")
        self._table = table
        self._folder = data_dir / f"{table}.parquet"
        self._folder.mkdir()
        pq.write_table(
            make_arrow_table("airlines", airlines), data_dir / "airlines.parquet"
        )

    def add(self, *rows):
        staging_path = self._folder.parent / "unfinished"
        pq.write_table(make_arrow_table(self._table, rows), staging_path)
        staging_path.rename(
            self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        )

    def run(self, spark, job, **options):
        return job(spark, self.data_dir, self.output_dir, **options)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate small tables with many ties, duplicates, nulls and boundary values."""
    rng = random.Random(seed)
    flights = [_make_edge_case_flight(rng) for _ in range(1_500)]
    flights += rng.choices(flights, k=150) + [make_flight()] * 700 + [{}] * 3
    text_rows = [_to_text_row(row, rng) for row in flights[:400]]
    stored_flights = rng.choices(flights, k=700) + [
        _make_edge_case_flight(rng) for _ in range(50)
    ]
    ids = rng.sample(range(1, 900), len(stored_flights) - 2) + [2**40, 2**50]
    tables = {
        "flights": flights,
        "flights_text": text_rows + text_rows[:30] + text_rows[:5] * 9 + [{}] * 2,
        "stored_flights": [
            row | {"id": row_id} for row, row_id in zip(stored_flights, ids)
        ],
        "flight_updates": _make_edge_case_messages(flights[:40], rng),
        "flight_files": _make_edge_case_files(text_rows, rng),
        **_make_edge_case_lookups(),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    contents = [file["csv_bytes"] for file in tables["flight_files"]]
    return tables | {"flight_export": split_into_chunks(contents, 300, rng)}


def split_into_chunks(
    contents: list[bytes], max_chunk_size: int, rng: random.Random
) -> list[dict]:
    """Split files at random offsets into shuffled ``flight_export`` rows. Chunks may be empty."""
    chunks = []
    for file_id, content in enumerate(contents):
        while content:
            size = rng.choice(
                [0, 1, *(rng.randint(1, max_chunk_size) for _ in range(4))]
            )
            chunk, content = content[:size], content[size:]
            chunks.append(
                {"piece_id": len(chunks), "file_id": file_id, "csv_bytes": chunk}
            )
    rng.shuffle(chunks)
    return chunks


def _make_edge_case_flight(rng: random.Random) -> dict:
    def sample_value(typical_values, edge_cases):
        return rng.choice(edge_cases if rng.random() < 0.06 else typical_values)

    def sample_delay():
        return sample_value(
            [-30, -1, 0, 0, 1, 14, 15, 30, 31, 59, 60, 90], [None] * 9 + [2**31 - 1]
        )

    hour = rng.randrange(24)
    edge_case_hours = [None, -1, 24, 99]
    edge_case_dates = [
        None,
        date(1500, 3, 1),
        date(1969, 12, 31),
        date(2023, 4, 30),
        date(9999, 12, 30),
    ]
    edge_case_distances = [None, 0.0, -0.0, -5.0, math.nan, math.inf, -math.inf]
    return {
        "flight_date": sample_value(
            [DAY + timedelta(days) for days in (0, 0, 1, 2, 3, 7, 8)], edge_case_dates
        ),
        "day_of_week": sample_value([1, 2, 7], [None, 0, 8]),
        "airline": sample_value(AIRLINES, EDGE_CASE_CODES),
        "flight_number": sample_value(range(1, 9), [None, -1, 2**62]),
        "tail_number": sample_value(
            [f"T{n}" for n in range(20)], [None, "", "UNKNOWN", "T" * 21]
        ),
        "origin_airport": sample_value(AIRPORTS, EDGE_CASE_CODES),
        "destination_airport": sample_value(AIRPORTS, [*EDGE_CASE_CODES, "END"]),
        "departure_delay": sample_delay(),
        "distance": sample_value(
            [200.25, 500.0, 1000.0, 1000.00001, 2400.1], edge_case_distances
        ),
        "arrival_delay": sample_delay(),
        "diverted": sample_value([0], [None, 1, 1, 2]),
        "cancelled": sample_value([0] * 9 + [1], [None, -1, 2]),
        "cancellation_reason": sample_value(
            [None, "A", "B", "C", "D"], ["a", "A ", "", "А"]
        ),
        **{
            f"{cause}_delay": rng.choice([None, sample_delay()])
            for cause in DELAY_CAUSES
        },
        "departure_hour": sample_value([hour], edge_case_hours),
        "arrival_hour": sample_value(
            [(hour + hours) % 24 for hours in (0, 1, 2, 5)], edge_case_hours
        ),
    }


def _to_text_row(row: dict, rng: random.Random) -> dict:
    text_row = {
        name: None if value is None else str(value) for name, value in row.items()
    }
    numeric_edge_cases = dict.fromkeys(NUMERIC_COLUMNS, EDGE_CASE_NUMBERS)
    for name, values in (
        numeric_edge_cases
        | {"flight_date": EDGE_CASE_DATES, "tail_number": EDGE_CASE_STRINGS}
    ).items():
        if rng.random() < (0.04 if name in numeric_edge_cases else 0.2):
            text_row[name] = rng.choice(values)
    return text_row


def _make_edge_case_messages(flights: list[dict], rng: random.Random) -> list[dict]:
    kinds = (
        ["departed"] * 4
        + ["arrived"] * 3
        + ["cancelled", "corrected", "withdrawn", "Arrived"]
    )
    messages = []
    for update_id in range(600):
        flight = rng.choice(
            [make_flight(), rng.choice(flights), _make_edge_case_flight(rng)]
        )
        values = _make_edge_case_flight(rng) | {
            name: flight[name] for name in FLIGHT_KEY
        }
        minute = 60 * rng.randrange(72) + rng.choice([0, 0, 0, 1e-5, 17])
        lag = rng.choice([0, 1, 60, 60.0001, 5_000, -3])
        messages.append(
            make_message(update_id, rng.choice(kinds), minute, lag, **values)
        )
    return messages + rng.choices(messages, k=120)


def _make_edge_case_files(text_rows: list[dict], rng: random.Random) -> list[dict]:
    contents = [b"", b"\xff\xfe", b"\xef\xbb\xbf", b"DATE,AIRLINE", b"X\n\n\n,\n"]
    for _ in range(30):
        columns = rng.choice([FLIGHT_COLUMNS, rng.sample(FLIGHT_COLUMNS, 9)])
        convert_case = rng.choice([str.upper, str.lower])
        extra_columns = rng.choice([[], ["REMARKS, ETC"], ["DISTANCE "]])
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator=rng.choice(["\n", "\r\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(
            [convert_case(FLIGHT_HEADER[name]) for name in columns] + extra_columns
        )
        for row in rng.choices(text_rows, k=rng.randrange(25)):
            fields = [row[name] for name in columns] + [
                rng.choice(EDGE_CASE_STRINGS) for _ in extra_columns
            ]
            malformed_rows = [fields[:4], [*fields, "more"], [""] * len(fields), []]
            writer.writerow(rng.choice([fields] * 20 + malformed_rows))
        csv_text = rng.choice(["", "\ufeff"]) + buffer.getvalue()
        csv_text = rng.choice([csv_text, csv_text.rstrip("\r\n")])
        contents.append(csv_text.encode(rng.choice(["utf-8", "utf-16-le"])))
    rng.shuffle(contents)
    return [
        make_delivery(file_id, content, f"flights_{file_id % 22}.csv", rng.randrange(3))
        for file_id, content in enumerate(contents)
    ]


def _make_edge_case_lookups() -> dict[str, list[dict]]:
    airlines = [
        ("AA", "😀 Air"),
        ("AA", "ｚ Air"),
        ("AA", None),
        ("BB", "B"),
        ("BB", "B"),
    ]
    airlines += [
        ("CC", None),
        (None, "Nobody"),
        (None, "Nobody"),
        ("ZZ", "x"),
        ("ZZ", "X"),
    ]
    airports = [
        ("HUB", "Hub Field", "Hubton", 40.0, -100.0),
        ("HUB", "A Hub", None, 40.0, -101.0),
        ("HUB", None, "Aton", -100.0, 40.0),
        ("ONE", "One", "Oneville", 47.0, -101.0),
        ("TWO", None, None, math.nan, 3.0),
        ("TEN", "Far Side", "Antipode", -39.0, 79.0),
        ("EAS", "East", "Isle", 0.0, 179.0),
        ("WES", "West", "Isle", 0.0, -178.0),
        (None, "Nowhere", "Nowhere", 0.0, 0.0),
    ]
    airlines_csv = '\ufeffairline,iata code\r\n" Añ, ""A"" ",007\r\n\r\n,\r\nB\r\nB'
    files = [
        ("airlines.csv", airlines_csv.encode()),
        (
            "airports.csv",
            b'IATA CODE,Airport,City,Latitude,Longitude\nA,a,,"1,5", 2e2 \n,,,,\nB\n',
        ),
    ]
    tables = {"airlines": airlines, "airports": airports, "lookup_files": files}
    return {
        table: [dict(zip(TABLE_SCHEMAS[table].names, row)) for row in rows]
        for table, rows in tables.items()
    }
