"""Tests for the command-line interface. All input files are synthetic."""

from pathlib import Path

import pytest

from skyledger import cli
from skyledger.plans.catalog import discover_jobs
from skyledger.storage.plain import publish
from tests.support import to_tuples


def test_csv_to_database_end_to_end(spark, tmp_path, database, capsys):
    (tmp_path / "flights_2015.csv").write_text(
        "DATE,AIRLINE,ORIGIN_AIRPORT,DEPARTURE_DELAY,DISTANCE,ARRIVAL_DELAY\n"
        "2015-01-01,AA,HUB,10,1500,20\n"
        "2015-01-02,AA,HUB,0,250,-2\n"
    )
    (tmp_path / "airlines.csv").write_text("IATA CODE,AIRLINE\nAA,Made-up Air\n")
    (tmp_path / "airports.csv").write_text("IATA CODE,Airport\nHUB,Hub Field\n")
    common_args = [
        str(tmp_path),
        "--output-dir",
        f"{tmp_path}/out",
        "--jdbc-url",
        database.url,
    ]

    for _ in range(2):
        cli.main(["run", "run_whole_job_on_export", *common_args])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|airline_delay|AA|Made-upAir|7.0|2|" in stdout
    assert "|airport_cancellation|HUB|HubField|0.0|2|" in stdout

    count_sql = "SELECT count(*), count_if(is_long_haul) FROM flights"
    cli.main(
        [
            "run",
            "adhoc_flight_sql",
            *common_args,
            "--sql",
            count_sql,
            "--save",
            f"{tmp_path}/counts",
        ]
    )
    assert to_tuples(spark.read.parquet(f"{tmp_path}/counts")) == [(2, 1)]


def test_every_job_is_listed(capsys):
    cli.main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        discover_jobs()
    )


@pytest.mark.parametrize("page", ["README.md", "docs/jobs.md"])
def test_every_job_is_documented(page):
    text = (Path(__file__).parents[1] / page).read_text(encoding="utf-8")
    assert [job for job in discover_jobs() if job not in text] == []


@pytest.mark.parametrize(
    ("job", "option", "complaint"),
    [
        ("verify_flights", "--seed", "verify_flights takes no seed"),
        ("run_whole_job", "--run-id", "needs --output-dir"),
        ("run_whole_job", "--jdbc-table", "need --jdbc-url"),
    ],
)
def test_rejects_inapplicable_options(capsys, job, option, complaint):
    with pytest.raises(SystemExit):
        cli.main(["run", job, "anywhere", option, "1"])
    assert complaint in capsys.readouterr().err


def test_ddl_prints_create_table_statements(capsys):
    cli.main(["ddl"])
    stdout = capsys.readouterr().out
    assert stdout.startswith("CREATE TABLE flights (")
    assert stdout.count('"tail_number" VARCHAR(20),') == 2


def test_shows_current_table_and_lists_superseded_versions(spark, tmp_path, capsys):
    for word in ("old", "new"):
        publish(spark.sql("SELECT :word AS word", {"word": word}), f"{tmp_path}/table")
    cli.main(["show", f"{tmp_path}/table"])
    stdout = capsys.readouterr().out
    assert "new" in stdout and "old" not in stdout
    cli.main(["superseded", f"{tmp_path}/table"])
    assert to_tuples(spark.read.parquet(*capsys.readouterr().out.splitlines())) == [
        ("old",)
    ]
