"""Tests for read-only ad hoc SQL requests."""

from datetime import date

import pytest

from hazeline.plans.adhoc import (
    RequestRefusedError,
    Request,
    run_sql,
    serve_request,
    serve_requests,
    stringify_result,
)
from hazeline.plans.lake import Lake
from hazeline.queries.lake import adhoc_sql_query
from hazeline.schemas import DATE, STRING, schema_of
from hazeline.sources.tables import Table
from tests.archives import make_df, gas_row, make_sensor_row, write_archive
from tests.compare import assert_same_rows, list_data_files

DAY = date(2025, 2, 1)
TEXTS = (None, "", " padded ", 'a,"b"\\', "two\nlines", "#é😷")


@pytest.fixture(scope="module")
def notes(spark):
    lake = Lake.temporary(spark)
    table = Table(spark, lake.folder("notes"), schema_of(note=STRING, date=DATE))
    table.append(
        make_df(
            spark,
            table.schema,
            [*((text, DAY) for text in TEXTS), ("other", date(2025, 2, 2))],
        )
    )
    lake.catalog.register_table("notes", table)
    return lake


def test_saved_result_round_trips(spark, notes, tmp_path):
    query = " SELECT note, date, note FROM {table} WHERE date = '{date}'; "
    result = serve_request(
        spark, f" {notes.database}\n", " notes ", query, str(tmp_path), DAY
    )
    assert (result.columns, result.row_count) == (["note", "date", "note"], len(TEXTS))
    assert_same_rows(result.rows, [(text, "2025-02-01", text) for text in TEXTS])
    assert spark.catalog.currentDatabase() == "default"


def test_single_column_result_preserves_null_rows(spark, notes, tmp_path):
    result = serve_request(
        spark, notes.database, "notes", "SELECT note FROM {table}", str(tmp_path)
    )
    assert_same_rows(result.rows, [(text,) for text in (*TEXTS, "other")])


@pytest.mark.parametrize(
    "query",
    [
        "WITH n AS (SELECT * FROM {table}) SELECT count(*) FROM n",
        "/* drop it; */ (SELECT count(*) FROM notes WHERE note IS DISTINCT FROM 'delete; it\\'s') -- insert",
    ],
)
def test_accepts_single_read_only_query(spark, notes, query):
    assert run_sql(spark, notes.database, "notes", query).first()[0] == len(TEXTS) + 1


@pytest.mark.parametrize(
    "query",
    [
        " ",
        "DROP TABLE {table}",
        "INSERT OVERWRITE {table} SELECT * FROM {table} WHERE false",
        "WITH n AS (SELECT * FROM {table}) INSERT INTO {table} SELECT * FROM n",
        "FROM {table} INSERT INTO {table} SELECT *",
        "SELECT 1; DROP TABLE {table}",
        "ALTER TABLE {table} ADD COLUMN more INT",
        "SET spark.sql.session.timeZone = CET",
        "EXECUTE IMMEDIATE 'DROP TABLE {table}'",
        "BEGIN DROP TABLE {table}; END",
        "SELECT reflect('java.lang.System', 'getProperty', 'user.dir')",
        "SELECT (SELECT IDENTIFIER('java' || '_method')('java.util.UUID', 'randomUUID'))",
        "SELECT try_reflect('java.util.UUID', 'randomUUID') FROM VALUES (1)",
        "SELECT no_such_column FROM {table}",
        "SELECT TRANSFORM(note) USING 'cat' FROM {table}",
    ],
)
def test_rejects_unsafe_or_invalid_sql_before_execution(spark, notes, query):
    files_before = list_data_files(notes.root)
    with pytest.raises(RequestRefusedError):
        run_sql(spark, notes.database, "notes", query)
    assert list_data_files(notes.root) == files_before
    assert notes.catalog.table("notes").columns == ["note", "date"]


@pytest.mark.parametrize(("database", "table"), [(" ", "notes"), ("air_lake", None)])
def test_rejects_blank_arguments(spark, database, table):
    with pytest.raises(RequestRefusedError, match="blank"):
        run_sql(spark, database, table, "SELECT 1")


def test_doubles_use_shortest_string_representation(spark):
    cases = [
        (68, "68.0"),
        (-0.0, "0.0"),
        (1.5e7, "1.5E7"),
        (0.001, "0.001"),
        (-2e-4, "-2.0E-4"),
        (None, None),
    ]
    cases += [
        (2e23, "2.0E23"),
        (2.82879384806159e17, "2.82879384806159E17"),
        (float("inf"), "Infinity"),
    ]
    doubles_df = make_df(spark, "value double", [(value,) for value, _ in cases])
    assert [row.value for row in stringify_result(doubles_df).collect()] == [
        text for _, text in cases
    ]


def test_each_request_returns_status_and_only_complete_results_are_saved(
    spark, notes, tmp_path
):
    requests = [
        Request("notes", "DROP TABLE {table}"),
        Request("notes", "SELECT nothing FROM {table}"),
        Request("notes", "SELECT 1 / (length(note) - 5) FROM {table}"),
        Request(
            "notes",
            f"SELECT id FROM range({10**18}) WHERE id < 9 OR xxhash64(id) = 0",
            time_limit=2,
        ),
        Request("notes", "SELECT DISTINCT date FROM {table}"),
    ]
    *failures, success = serve_requests(spark, notes.database, requests, str(tmp_path))
    assert [
        (response.status, response.answer, bool(response.error))
        for response in failures
    ] == [(status, None, True) for status in (400, 500, 500, 504)]
    assert (success.status, success.answer.row_count) == (200, 2)
    assert [str(result_dir) for result_dir in tmp_path.iterdir()] == [
        success.answer.path
    ]
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    assert not spark.sparkContext.statusTracker().getActiveJobsIds()


def test_query_reads_all_four_tables_from_requested_archive(spark, tmp_path_factory):
    tables = ("bronze_sensor", "silver_sensor", "silver_gas", "air_lake.gold_aqi")
    query = "SELECT " + ", ".join(f"(SELECT count(*) FROM {table})" for table in tables)
    for hours in (3, 1):
        readings = [
            make_sensor_row(hour, name=name)
            for hour in range(hours)
            for name in ("s1", "s1", "")
        ]
        archive = write_archive(
            tmp_path_factory.mktemp("own"),
            sensor_readings=readings,
            gas_snapshots=[gas_row(0)],
        )
        assert list(map(int, adhoc_sql_query(spark, archive, query).first())) == [
            3 * hours,
            2 * hours,
            1,
            hours,
        ]
        assert (
            spark.read.parquet(f"{archive}/sensor_readings.parquet").count()
            == 3 * hours
        )


def test_does_not_overwrite_existing_user_database(spark, notes, empty_archive):
    with pytest.raises(ValueError, match="exists already"):
        adhoc_sql_query(spark, empty_archive, database=notes.database)
    assert notes.catalog.table("notes").count() == len(TEXTS) + 1
