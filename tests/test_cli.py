"""Tests for CLI command dispatch and exit statuses."""

import sqlite3
from contextlib import closing
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gridfence.cli import main
from tests.tables import CAMDEN, FLEET_TABLES, LEEDS, make_arrow_table, at, write_tables

UPLOAD = (1, 99, 20, *CAMDEN, at(0), at(1))


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command against the fleet tables."""
    input_dir = write_tables(tmp_path, **FLEET_TABLES, capture_uploads=[UPLOAD])
    return lambda command: main(
        [*command.format(tmp=tmp_path).split(), "--input", input_dir]
    )


def read_latest_export(folder: Path) -> list[str]:
    return (folder / "part-00000.csv").read_text().splitlines()[1:]


def test_daily_pipeline_end_to_end(run, tmp_path):
    assert run("report --output {tmp}/london --strict") == 1
    assert not (tmp_path / "london").exists()
    assert run("merge") == 0
    assert run("enrich --save-every 3") == 0
    assert run("report --output {tmp}/london --strict") == 0
    assert read_latest_export(tmp_path / "london") == [
        "Northern,1,3",
        "Roaming,2,3",
        "Thames,3,3",
    ]
    assert run("report --output {tmp}/wales --box 52,51,-4,-3") == 0
    assert read_latest_export(tmp_path / "wales") == ["Roaming,2,3"]


def test_next_report_includes_new_input_captures(run, tmp_path):
    assert run("enrich") == 0
    write_tables(
        tmp_path,
        **FLEET_TABLES | {"captures": [*FLEET_TABLES["captures"], (9, 20, *CAMDEN)]},
    )
    strict_report = "report --output {tmp}/london --strict"
    assert [run(strict_report), run("enrich"), run(strict_report)] == [1, 0, 0]
    assert read_latest_export(tmp_path / "london") == [
        "Northern,1,3",
        "Roaming,2,3",
        "Thames,3,3",
    ]


def test_failed_pairs_fail_run_and_are_written_to_audit_table(run, tmp_path):
    assert run("enrich --converter replay --attempts 1") == 1
    assert (
        pq.read_table(tmp_path / "store/service_audit")["cause"].to_pylist()
        == ["no_reply"] * 4
    )


def test_until_stable_reruns_while_making_progress(spark, tmp_path):
    # Synthetic replies: one pair succeeds on the first request, the other on the second.
    valid_body = '{"status": "ok", "latitude": 1, "longitude": 2}'
    replies = [(CAMDEN, 200), (LEEDS, 503), (LEEDS, 200)]
    input_dir = write_tables(
        tmp_path,
        captures=[(1, 1, *CAMDEN), (2, 1, *LEEDS)],
        lookup_replies=[
            (n, *pair, at(0), status, 1, valid_body)
            for n, (pair, status) in enumerate(replies)
        ],
    )
    command = "enrich --converter replay --attempts 1 --until-stable --input"
    assert main([*command.split(), input_dir]) == 0


def test_analysis_reads_output_of_earlier_jobs(run, capsys):
    def get_pending_pair_counts():
        assert run("analyse next-run") == 0
        return pq.read_table(capsys.readouterr().out.strip())[
            "pending_pairs"
        ].to_pylist()

    assert get_pending_pair_counts() == [4]
    assert run("enrich") == 0
    assert get_pending_pair_counts() == [0]
    assert run("superseded") == 0
    superseded_paths = [
        line.partition("/store/")[2] for line in capsys.readouterr().out.splitlines()
    ]
    assert superseded_paths == [
        "analyses/next-run/v000001",
        "captures_conversions/0/v000001-added",
    ]


def test_imports_enriches_and_reports_sqlite_database(spark, tmp_path):
    with closing(sqlite3.connect(tmp_path / "fleet.db")) as connection:
        connection.executescript(f"""
            CREATE TABLE team AS SELECT 1 AS id, 'Thames' AS name;
            CREATE TABLE devices AS SELECT 10 AS device_id, 1 AS group_id;
            CREATE TABLE captures (id, unit, easting, northing);
            INSERT INTO captures VALUES (1, 10, {CAMDEN[0]}, {CAMDEN[1]});
            """)
    commands = [
        "import device_groups --database {tmp}/fleet.db --source team --column group_id=id",
        "import devices --database {tmp}/fleet.db",
        "import captures --database {tmp}/fleet.db --column capture_id=id --column device_id=unit",
        "enrich",
        "report --strict --output {tmp}/london",
    ]
    for command in commands:
        assert (
            main([*command.format(tmp=tmp_path).split(), "--input", str(tmp_path)]) == 0
        )
    assert read_latest_export(tmp_path / "london") == ["Thames,1,1"]


@pytest.mark.parametrize(
    "line",
    [
        "enrich --converter abacus",
        "enrich --converter service",
        "enrich --converter learned",
        "enrich --attempts 0",
        "stream lookups --inbox {tmp}",
        "stream new_pairs --inbox {tmp} --drain 5",
    ],
)
def test_setup_error_exits_with_status_2(run, tmp_path, line):
    assert run(line) == 2
    assert not (tmp_path / "store").exists()


@pytest.mark.parametrize(
    "line", ["enrich --save-every 0", "report --output x --box 50,51,0,1"]
)
def test_invalid_options_exit_with_status_2(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)


def test_runtime_error_exits_with_status_1(spark, tmp_path):
    assert (
        main(["report", "--input", str(tmp_path), "--output", str(tmp_path / "report")])
        == 1
    )


@pytest.mark.parametrize(
    ("line", "output"),
    [
        ("migrate", "."),
        ("load", "store/loaded_captures"),
        ("append lines", "store/captures"),
        ("append uploads", "store/captures"),
        ("sketch --since 2025-03-03", "store/active_devices"),
        ("fix --store {tmp}/elsewhere", "elsewhere/captures"),
        ("history", "store/position_history"),
        ("learn", "store/learned_converter"),
        ("backfill --date 2025-03-03", "store/daily_reports"),
        ("fence-reports --output {tmp}/fences", "fences"),
        (
            "stream enriched_uploads --inbox {tmp}/inbox",
            "store/streams/enriched_uploads/captures",
        ),
        (
            "stream latest_positions --inbox {tmp}/inbox --output {tmp}/last",
            "last/v000001",
        ),
    ],
)
def test_other_commands_succeed_and_write_output(run, tmp_path, line, output):
    (tmp_path / "inbox").mkdir()
    pq.write_table(
        make_arrow_table("capture_uploads", [UPLOAD]), tmp_path / "inbox" / "1.parquet"
    )
    assert run(line) == 0
    assert (tmp_path / output).exists()
