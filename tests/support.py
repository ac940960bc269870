"""Helpers for building test inputs and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventlens.queries import crosscheck
from eventlens.sources.landing import SCHEMAS
from eventlens.sources.tables import Table
from eventlens.sources.warehouse import TableFiles, Warehouse

NAN, INF = math.nan, math.inf
Record = Mapping[str, object] | Sequence[object]


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def create_session(spark: SparkSession, options: Mapping[str, str]) -> SparkSession:
    """Create a new session on the same SparkContext with the given SQL config overrides."""
    session = spark.newSession()
    for name, value in options.items():
        session.conf.set(name, value)
    return session


def create_arrow_table(schema: str, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table from dicts or tuples in column order. Missing fields are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    record_dicts = [
        record if isinstance(record, Mapping) else dict(zip(arrow_schema.names, record))
        for record in records
    ]
    return pa.Table.from_pylist(record_dicts, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, records: Iterable[Record] = ()
) -> DataFrame:
    """Create a DataFrame from records. `schema` is a DDL string or the name of a landing dataset."""
    return spark.createDataFrame(create_arrow_table(schema, records))


def write_landing_file(
    landing_dir: Path, name: str, records: Iterable[Record] | pa.Table
) -> None:
    """Add a Parquet file to a landing dataset atomically, since a stream may be reading the directory."""
    dataset_dir = landing_dir / f"{name}.parquet"
    dataset_dir.mkdir(parents=True, exist_ok=True)
    table = (
        records if isinstance(records, pa.Table) else create_arrow_table(name, records)
    )
    temp_path = dataset_dir / "_draft"
    pq.write_table(table, temp_path)
    temp_path.rename(dataset_dir / f"{len(list(dataset_dir.iterdir())):04d}.parquet")


def sample(data_dir: Path, name: str) -> pa.Table:
    """Read a sample dataset's declared columns in arrival order (by `seq`, or by `symbol` if there is no `seq`)."""
    columns = create_arrow_table(name, []).column_names
    return pq.read_table(data_dir / f"{name}.parquet", columns=columns).sort_by(
        "seq" if "seq" in columns else "symbol"
    )


class SimulatedCrash(Exception):
    """Raised to simulate a crash of the whole application."""


@contextmanager
def crashing_before(table: Table) -> Iterator[None]:
    """Inject a crash just before `table` is published and assert that the block raises it."""
    original_publish = Warehouse._publish

    def publish_or_crash(warehouse: Warehouse, group: str, *args: object) -> None:
        if group == (table.group or table.name):
            raise SimulatedCrash(f"crashed before {table.name}")
        original_publish(warehouse, group, *args)

    with patch.object(Warehouse, "_publish", publish_or_crash), pytest.raises(
        Exception, match="crashed before"
    ):
        yield


def collect_records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str, order: Sequence[str] = ()) -> list:
    """Collect `columns` as tuples (scalars for a single column), sorted by `order` if given, else by `columns`."""
    selected_df = df.orderBy(*(order or columns)).select(*columns)
    rows = [tuple(record.values()) for record in collect_records(selected_df)]
    return [value for (value,) in rows] if len(columns) == 1 else rows


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each `key` value to a tuple of `columns` (a scalar for a single column). Keys must be unique."""
    records = collect_records(df)
    rows_by_key = {
        record[key]: tuple(record[column] for column in columns) for record in records
    }
    assert len(rows_by_key) == len(records), f"{key} repeats"
    return (
        {key: value for key, (value,) in rows_by_key.items()}
        if len(columns) == 1
        else rows_by_key
    )


def run_sql(sql: str, landing_dir: Path) -> list[dict]:
    """Run a DuckDB query against the datasets in a landing directory and return its rows."""
    with duckdb.connect() as connection:
        for path in landing_dir.glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table().to_pylist()


def run_crosscheck(name: str, landing_dir: Path) -> list[dict]:
    """Run the named cross-check query and return its rows."""
    return run_sql(crosscheck.statement(name), landing_dir)


def assert_rows_equal(
    actual: Sequence[dict], expected: Sequence[dict], ignoring: Sequence[str] = ()
) -> None:
    """Assert that the rows match in any order, tolerating only floating-point error from summation order."""
    left, right = (_sort_rows(rows, ignoring) for rows in (actual, expected))
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
    mismatches = [
        (row, expected_row)
        for row, expected_row in zip(left, right)
        if row != expected_row and not _close(row, expected_row)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(left)} rows differ, such as\n{mismatches[0][0]}\n{mismatches[0][1]}"


def _sort_rows(rows: Sequence[dict], ignoring: Sequence[str]) -> list[dict]:
    def strip_timezone(value: object) -> object:
        return value.replace(tzinfo=None) if isinstance(value, datetime) else value

    def sort_key(row: dict) -> list:
        return [
            (value is None, value if not isinstance(value, list) else repr(value))
            for value in row.values()
        ]

    normalized = [
        {
            name: strip_timezone(row[name])
            for name in sorted(row)
            if name not in ignoring
        }
        for row in rows
    ]
    return sorted(normalized, key=lambda row: sort_key(_round_floats(row)))


def _round_floats(row: dict) -> dict:
    return {
        name: round(value, 3) if isinstance(value, float) else value
        for name, value in row.items()
    }


def _close(left: dict, right: dict) -> bool:
    def values_match(a: object, b: object) -> bool:
        return (
            math.isclose(a, b, rel_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )

    return left.keys() == right.keys() and all(
        map(values_match, left.values(), right.values())
    )


def count_rows_scanned(df: DataFrame) -> int:
    """Execute `df` and return the number of rows output by its file scans. The plan must not contain a shuffle."""
    df.collect()
    scans = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        scans.apply(i).metrics().apply("numOutputRows").value()
        for i in range(scans.size())
    )


@contextmanager
def unreadable(files: TableFiles) -> Iterator[None]:
    """Temporarily corrupt the given Parquet files so that any read within the block fails."""
    paths = [
        path
        for folder in files.folders
        for path in Path(files.warehouse.root, folder).rglob("*.parquet")
    ]
    original_contents = {path: path.read_bytes() for path in paths}
    assert original_contents
    for path in paths:
        path.write_text("deliberately corrupted for the test")
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)
