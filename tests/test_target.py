"""The target table behaves alike in shared storage and in a database."""

import dataclasses

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, month, spark_partition_id

from skyledger.operators import loading
from skyledger.plans import loads
from skyledger.plans.sql import get_sql_statements
from skyledger.storage.database import DatabaseConfig, JdbcTarget, open_target
from skyledger.storage.target import FLIGHT_REPORTS, FLIGHTS_LAYOUT
from tests import made_up
from tests.made_up import make_flight, make_df, make_message
from tests.support import (
    assert_same_rows,
    assert_subset,
    inject_failure,
    run_sql,
    to_tuples,
)


@pytest.fixture(params=["shared storage", "database"])
def new_target(request, spark, tmp_path, database):
    db_config = database if request.param == "database" else None

    def make_target(stored_rows=None, layout=FLIGHTS_LAYOUT):
        initial_df = stored_rows and loading.from_stored_flights(
            make_df(spark, stored_rows, "stored_flights")
        )
        return open_target(spark, str(tmp_path), db_config, layout, initial_df)

    return make_target


@pytest.fixture(scope="module")
def storable_dir(tmp_path_factory):
    """Write the edge-case tables without values Derby rejects: NaN, infinity, over-length stored text."""
    tables = made_up.make_edge_case_tables(seed=1)
    for name in ("flights", "stored_flights", "flight_updates"):
        tables[name] = [
            row for row in tables[name] if abs(row.get("distance") or 0) < 1e9
        ]
    max_lengths = loading.MAX_TEXT_LENGTHS.items()
    tables["stored_flights"] = [
        row
        for row in tables["stored_flights"]
        if all(
            len(row.get(column) or "") <= max_length
            for column, max_length in max_lengths
        )
    ]
    # Derby counts a character outside the Basic Multilingual Plane as two characters.
    tables = {
        name: [row for row in rows if "😀" not in str(row)]
        for name, rows in tables.items()
    }
    return made_up.write_data_dir(tmp_path_factory.mktemp("storable"), **tables)


def make_target_rows(spark, *flight_numbers):
    return loading.to_target_rows(
        make_df(spark, [make_flight(flight_number=n) for n in flight_numbers])
    )


def read_flight_numbers_by_id(target):
    return dict(to_tuples(target.read().select("id", "flight_number")))


def test_loads_assign_new_unique_ids_and_preserve_existing_ids(spark, new_target):
    target = new_target([make_flight(id=7), make_flight(id=2**40, flight_number=2)])
    target.append(make_target_rows(spark))
    target.append(make_target_rows(spark, 3, 3))
    target.append(make_target_rows(spark, 4))

    flight_numbers_by_id = read_flight_numbers_by_id(new_target())
    assert (flight_numbers_by_id.pop(7), flight_numbers_by_id.pop(2**40)) == (1, 2)
    assert (
        sorted(flight_numbers_by_id.values()) == [3, 3, 4]
        and min(flight_numbers_by_id) > 2**40
    )

    target.replace(make_target_rows(spark, 5))
    ((new_id, flight_number),) = read_flight_numbers_by_id(target).items()
    assert flight_number == 5 and new_id > max(flight_numbers_by_id)


@pytest.mark.parametrize("change", ["replace", "append"])
def test_failed_load_leaves_target_unchanged(spark, new_target, change):
    target = new_target([make_flight(id=1)])
    with pytest.raises(Exception, match="made-up failure"):
        getattr(target, change)(
            inject_failure(make_target_rows(spark, 2, 3), col("flight_number") == 3)
        )
    with pytest.raises(Exception, match="airline is longer than 10"):
        getattr(target, change)(
            make_target_rows(spark, 2).withColumn("airline", lit("TENLETTERS "))
        )
    assert read_flight_numbers_by_id(target) == {1: 1}


def test_batch_replay_is_idempotent(spark, new_target):
    target = new_target(layout=FLIGHT_REPORTS)
    for batch_id in (0, 1, 1):
        reports_df = make_df(
            spark, [make_message(batch_id, "arrived")], "flight_updates"
        )
        target.append(
            loading.to_target_rows(reports_df, FLIGHT_REPORTS), f"batch-{batch_id}"
        )
    assert_same_rows(target.read().select("update_id"), [(0,), (1,)])


def test_deduplication_is_idempotent(new_target):
    target = new_target([make_flight(id=n, flight_number=n % 2) for n in (5, 2, 9, 3)])
    assert_same_rows(
        loading.deduplicate_target(target).select("id", "removed_copies"),
        [(2, 0), (3, 2)],
    )
    assert_same_rows(
        loading.deduplicate_target(target).select("id", "removed_copies"),
        [(2, 0), (3, 0)],
    )
    assert read_flight_numbers_by_id(new_target()) == {2: 0, 3: 1}


def test_deduplication_preserves_loaded_long_haul_flag(spark, new_target):
    target = new_target()
    target.append(
        loading.to_target_rows(make_df(spark, [make_flight(distance=1000.00001)] * 2))
    )
    loading.deduplicate_target(target)
    deduplicated_df = new_target().read()
    assert deduplicated_df.columns == FLIGHTS_LAYOUT.schema.names
    assert to_tuples(
        deduplicated_df.select("distance", "is_long_haul", "day_part")
    ) == [(1000, True, "Morning")]


def test_failed_transaction_rolls_back_and_drops_staging_table(spark, database):
    def make_reports(*update_ids):
        updates_df = make_df(
            spark, [make_message(n, "arrived") for n in update_ids], "flight_updates"
        )
        return loading.to_target_rows(updates_df, FLIGHT_REPORTS)

    target = open_target(spark, "unused", database, FLIGHT_REPORTS)
    target.replace(make_reports(1))
    with pytest.raises(Exception, match="duplicate key"):
        target.replace(make_reports(2, 2))
    assert to_tuples(target.read().select("update_id")) == [(1,)]
    tables_df = spark.read.jdbc(database.url, "SYS.SYSTABLES").where("TABLETYPE = 'T'")
    assert to_tuples(tables_df.select("TABLENAME")) == [("FLIGHT_REPORTS",)]


def test_rows_staged_twice_by_retried_task_are_loaded_once(
    spark, database, monkeypatch
):
    original_staged = JdbcTarget._staged
    monkeypatch.setattr(
        JdbcTarget, "_staged", lambda self, df: original_staged(self, df.union(df))
    )
    target = open_target(spark, "unused", database)
    target.append(make_target_rows(spark, 1, 1, 2))
    assert sorted(read_flight_numbers_by_id(target).values()) == [1, 1, 2]


def test_read_partitions_are_balanced_despite_id_gaps(spark, database):
    stored_rows = [
        make_flight(id=n)
        for n in (-(2**62), *range(400), *range(2**50, 2**50 + 400), 2**62)
    ]
    initial_df = loading.from_stored_flights(
        make_df(spark, stored_rows, "stored_flights")
    )
    parallel_config = dataclasses.replace(
        database, connections=8, table="loads.flights"
    )
    target_df = open_target(spark, "unused", parallel_config, initial=initial_df).read()
    partition_sizes = [
        count for _, count in target_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 802
        and len(partition_sizes) == 8
        and max(partition_sizes) <= 201
    )


def test_credentials_are_passed_to_jdbc_and_hidden_from_repr(spark, database):
    # Dummy credentials: Derby accepts any login and uses the username as the schema.
    credentials = {"user": "pilot", "password": "made-up"}
    options = credentials | {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    db_config = DatabaseConfig(database.url, options)
    open_target(spark, "unused", db_config).replace(make_target_rows(spark, 1))
    assert spark.read.jdbc(database.url, "pilot.flights").count() == 1
    assert "made-up" not in repr(db_config)


def test_rejects_sql_injection_in_table_name(spark, database):
    with pytest.raises(ValueError, match="table name"):
        JdbcTarget(spark, dataclasses.replace(database, table="flights; DROP TABLE x"))


@pytest.mark.parametrize("data", ["medium", "awkward", "empty"])
def test_sample_load_returns_up_to_ten_thousand_valid_rows(spark, data_dirs, data):
    valid_rows = run_sql(
        data_dirs[data], get_sql_statements()["replace_target_flights"]
    )
    loaded_rows = to_tuples(loads.load_flights_sample(spark, data_dirs[data]))
    assert len(loaded_rows) == min(10_000, valid_rows.num_rows)
    assert_subset(loaded_rows, valid_rows)


def test_seeded_sample_load_is_deterministic(spark, data_dirs):
    first_df, second_df = (
        loads.load_flights_sample(spark, data_dirs["medium"], seed=3) for _ in "12"
    )
    assert first_df.count() == 10_000
    assert_same_rows(first_df, second_df)


def test_sample_load_covers_all_months_unless_unseeded(spark, data_dirs):
    sample_df = loads.load_flights_sample(spark, data_dirs["large"], runs=1)
    monthly_counts_df = (
        sample_df.where("date IS NOT NULL").groupBy(month("date")).count()
    )
    assert [600 < count < 1_100 for _, count in to_tuples(monthly_counts_df)] == [
        True
    ] * 12
    assert (
        loads.load_flights_sample(spark, data_dirs["large"], seed=None).count()
        == 10_000
    )


def test_rejected_rows_are_quarantined(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    loads.replace_target_flights(spark, data_dir, f"{tmp_path}/replace")
    over_length_df = spark.read.parquet(
        f"{tmp_path}/replace/quarantine/over_long_flights"
    )
    assert_same_rows(
        over_length_df, run_sql(data_dir, get_sql_statements()["target_schema_rejects"])
    )

    report_df = loads.append_new_flights(spark, data_dir, f"{tmp_path}/append")
    rejected_df = spark.read.parquet(f"{tmp_path}/append/quarantine/rejected_flights")
    assert (
        rejected_df.count()
        == report_df.agg(F.sum("rejected_rows")).first()[0]
        > over_length_df.count()
    )


def test_adhoc_sql_can_query_all_three_views(spark, data_dirs):
    count_query = """SELECT (SELECT count(*) FROM {}), (SELECT count(*) FROM airlines), count(*)
                FROM airports"""
    result_df = loads.adhoc_flight_sql(
        spark, data_dirs["small"], sql=count_query.format("flights")
    )
    assert_same_rows(
        result_df, run_sql(data_dirs["small"], count_query.format("stored_flights"))
    )
