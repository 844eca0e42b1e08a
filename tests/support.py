"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stampcard.sources.schemas import TABLES, Table

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
SPARK_TYPES = {"INTEGER": "int", "VARCHAR": "string", "TIMESTAMP": "timestamp_ntz"}

BASE_TIME = datetime(2019, 8, 5, 10)


def get_sample_warehouse_path(name: str) -> str:
    """Return the path to a sample warehouse, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the sample {name}"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``BASE_TIME`` (Monday, 2019-08-05 10:00 UTC)."""
    return BASE_TIME + timedelta(seconds=seconds)


def view(user_id: str | None, seconds: float, campaign_id: object) -> tuple:
    return at(seconds), "GET", f"/campaigns/{campaign_id}", user_id


def make_issue_request(user_id: str | None, seconds: float, reward_id: object) -> tuple:
    return at(seconds), "POST", f"/rewards/{reward_id}", user_id


def make_other_request(user_id: str | None, seconds: float) -> tuple:
    return at(seconds), "GET", "/wallet", user_id


def _to_ddl(schema: Table | str) -> str:
    return schema.ddl if isinstance(schema, Table) else schema


def create_arrow_table(rows: Iterable[tuple], schema: Table | str) -> pa.Table:
    fields = [
        (name, ARROW_TYPES[dtype])
        for name, dtype in map(str.split, _to_ddl(schema).split(","))
    ]
    names = [name for name, _ in fields]
    records = [dict(zip(names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(fields))


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: Table | str
) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, schema), _to_ddl(schema))


def write_warehouse(folder: Path, **tables: Sequence[tuple]) -> str:
    """Write a Parquet warehouse and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, table in TABLES.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), table), folder / f"{name}.parquet"
        )
    return str(folder)


def write_lines(path: Path, *lines: str) -> str:
    """Write a text file and return its parent directory."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    return str(path.parent)


def list_visible_files(folder: Path | str) -> list[Path]:
    """List files recursively, skipping hidden ones such as local file system checksums."""
    return sorted(
        p for p in Path(folder).rglob("*") if p.is_file() and not p.name.startswith(".")
    )


def inject_failure(df: DataFrame) -> DataFrame:
    """Return a DataFrame that fails the Spark job when evaluated."""
    return df.filter("raise_error('stopped for the test') IS NULL")


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the total size of the shuffle files ``action`` leaves on disk in local mode."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[str]:
        local_dirs = map(Path, disk_manager.localDirsString())
        return {
            file.name
            for local_dir in local_dirs
            for file in local_dir.rglob("shuffle_*.data")
        }

    files_before = list_shuffle_files()
    action()
    return sum(
        disk_manager.getFile(name).length()
        for name in list_shuffle_files() - files_before
    )


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order, comparing floats last."""

    def sort_key(row: tuple) -> list:
        floats_last = sorted(row, key=lambda value: isinstance(value, float))
        return [(type(value).__name__, value) for value in floats_last]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return sort_rows(
        zip(*(column.to_pylist() for column in df.toArrow().columns), strict=True)
    )


def run_duckdb_query(
    data_dir: str, sql: str
) -> tuple[list[tuple[str, str]], list[tuple]]:
    """Query a warehouse with DuckDB and return the schema (as Spark dtypes) and sorted rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        schema = connection.sql(f"DESCRIBE {sql}").fetchall()
        dtypes = [
            (name, SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype, *_ in schema
        ]
        return dtypes, sort_rows(connection.sql(sql).fetchall())


def fetch_sql_rows(data_dir: str, sql: str) -> list[tuple]:
    return run_duckdb_query(data_dir, sql)[1]


def _values_equal(one: object, another: object) -> bool:
    if isinstance(one, float) and isinstance(another, float):
        return math.isclose(one, another, rel_tol=1e-9, abs_tol=1e-10)
    return one == another


def assert_rows_equal(df: DataFrame, expected: Iterable[Sequence]) -> None:
    """Assert that ``df`` contains exactly the expected rows, ignoring order."""
    actual_rows = collect_sorted_rows(df)
    expected_rows = sort_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows, strict=False):
        rows_match = len(row) == len(expected_row) and all(
            map(_values_equal, row, expected_row)
        )
        assert rows_match, f"{row} instead of {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that ``df`` has the columns, types and rows that DuckDB returns for ``sql``."""
    expected_dtypes, expected_rows = run_duckdb_query(data_dir, sql)
    assert df.dtypes == expected_dtypes, f"{df.dtypes} instead of {expected_dtypes}"
    assert_rows_equal(df, expected_rows)
