"""Reference CSV parser built on Python's ``csv`` module, used to validate Spark's parsing."""

import csv
import io
from datetime import date
from typing import NamedTuple

from skyledger.schemas import FLIGHT_HEADER, NUMERIC_COLUMNS


class Record(NamedTuple):
    text: str
    fields: list[str]


def is_utf16(content: bytes) -> bool:
    return content[:2] == b"\xff\xfe" or content[1:2] == b"\x00"


def parse(content: bytes) -> tuple[list[str], list[Record]]:
    """Parse CSV bytes into a header and a list of records."""
    text = content.decode("utf-16-le" if is_utf16(content) else "utf-8").removeprefix(
        "\ufeff"
    )
    lines = io.StringIO(text, newline="").readlines()
    reader, records, start = csv.reader(lines), [], 0
    for fields in reader:
        raw_record = "".join(lines[start : reader.line_num])
        start = reader.line_num
        if fields:
            records.append(
                Record(raw_record.removesuffix("\n").removesuffix("\r"), fields)
            )
    return (records[0].fields, records[1:]) if records else ([], [])


def to_number(text: str | None) -> float | None:
    try:
        return float(text) if text and not text.strip("0123456789+-.eE ") else None
    except ValueError:
        return None


def to_date(text: str | None) -> date | None:
    try:
        parsed_date = date.fromisoformat(text or "")
    except ValueError:
        return None
    return parsed_date if parsed_date.isoformat() == text else None


def record_to_dict(
    header: list[str], record: Record, header_map: dict[str, str] = FLIGHT_HEADER
) -> dict:
    """Map each column name to the record's raw string value, or None if empty or missing."""
    fields_by_name = dict(zip(map(str.upper, header), record.fields))
    return {
        column: fields_by_name.get(name.upper()) or None
        for column, name in header_map.items()
    }


def cast_record(text: dict) -> dict:
    numeric_values = {name: to_number(text[name]) for name in NUMERIC_COLUMNS}
    return text | numeric_values | {"flight_date": to_date(text["flight_date"])}


def parse_flights(content: bytes) -> list[dict]:
    header, records = parse(content)
    return [cast_record(record_to_dict(header, record)) for record in records]


def get_corruption_reason(header: list[str], record: Record) -> str | None:
    if len(record.fields) != len(header):
        return (
            "too_few_fields" if len(record.fields) < len(header) else "too_many_fields"
        )
    raw_values = record_to_dict(header, record)
    cast_failed = any(
        raw_values[name] and value is None
        for name, value in cast_record(raw_values).items()
    )
    return "bad_value" if cast_failed else None


def reassemble_files(chunks: list[dict]) -> list[bytes]:
    chunks_by_file = {}
    for chunk in sorted(chunks, key=lambda chunk: chunk["piece_id"]):
        chunks_by_file.setdefault(chunk["file_id"], []).append(chunk["csv_bytes"])
    return [b"".join(file_chunks) for file_chunks in chunks_by_file.values()]


def get_latest_deliveries(files: list[dict]) -> list[dict]:
    sorted_files = sorted(
        files, key=lambda file: (file["delivered_at"], file["file_id"])
    )
    return list({file["file_name"]: file for file in sorted_files}.values())
