"""Helpers for building small test inputs and comparing results."""

import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from footfall.definitions import build_definition_sql
from footfall.sources.schemas import INPUT_TABLES

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(14,2)": pa.decimal128(14, 2),
}


def micros(timestamp: datetime) -> int:
    return (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)


def make_event(
    name, offset_seconds=0, *, day="2024-10-02", device="d1", session="s1", **columns
):
    """Build a B2C iOS event `offset_seconds` into a session that starts at noon on `day`."""
    session_start = datetime.fromisoformat(day) + timedelta(hours=12)
    event_time = session_start + timedelta(seconds=offset_seconds)
    return {
        "event_date": day,
        "event_name": name,
        "app_instance_id": device,
        "max_session_id": session,
        "platform": "iOS",
        "currentmode": "b2c",
        "max_event_timestamp_micros": micros(event_time),
        "min_event_timestamp_micros": micros(session_start),
        "max_event_time_est": event_time.replace(microsecond=0) - timedelta(hours=5),
        "max_event_time_pst": event_time.replace(microsecond=0) - timedelta(hours=8),
    } | columns


def purchase(order_id, value, offset_seconds=0, **columns):
    defaults = {
        "transaction_id": order_id,
        "value": value,
        "user_id": "7",
        "line_items": "tv-1",
    }
    return make_event("ecommerce_purchase", offset_seconds, **defaults | columns)


def make_delivery(delivery_id, row, hour=0):
    return {
        "delivery_id": delivery_id,
        "delivered_at": datetime(2024, 11, 5, hour),
    } | row


def make_dataframe(spark, schema: str, rows):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    column_types = dict(column.split() for column in schema.split(", "))
    table = pa.Table.from_pylist(
        [dict(zip(column_types, row)) for row in rows], _arrow_schema(column_types)
    )
    return spark.createDataFrame(table)


def write_rows(path: Path, table: str, rows) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), _arrow_schema(INPUT_TABLES[table])), path
    )


def add_file(data_dir, table: str, rows) -> None:
    """Append one Parquet part file to a table in `data_dir`."""
    table_dir = Path(data_dir, f"{table}.parquet")
    write_rows(
        table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet", table, rows
    )


def write_tables(data_dir, **tables) -> str:
    """Write all input tables to `data_dir`. Omitted tables are written with no rows."""
    for table in INPUT_TABLES:
        add_file(data_dir, table, tables.get(table, ()))
    return str(data_dir)


@contextmanager
def unreadable(files):
    """Temporarily zero out files to verify that the enclosed block does not read them."""
    original_contents = {file: file.read_bytes() for file in files}
    assert original_contents
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    for file, content in original_contents.items():
        file.write_bytes(content)


def query(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as conn:
        for table in INPUT_TABLES:
            path = Path(data_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
        result = conn.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def query_reference(
    data_dir: str, name: str, start: str | None = None, end: str | None = None
):
    """Run the named result's reference SQL, optionally overriding the report window."""
    window_sql = (
        f"SELECT DATE '{start}' AS first_day, DATE '{end}' AS last_day" if start else ""
    )
    return query(data_dir, build_definition_sql(name, report_window=window_sql))


def records(rows) -> list[dict]:
    return rows if isinstance(rows, list) else [row.asDict() for row in rows.collect()]


def values(rows, *columns) -> list:
    """Return sorted values for one column, or sorted tuples for multiple columns."""
    selected = sorted(
        (tuple(row[name] for name in columns) for row in records(rows)), key=_sort_key
    )
    return [row[0] for row in selected] if len(columns) == 1 else selected


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match in any order, within float tolerance. Column names and order must match."""
    actual, expected = (
        sorted(records(rows), key=lambda row: _sort_key(row.values()))
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for found, wanted in zip(actual, expected):
        assert list(found) == list(
            wanted
        ), f"columns {list(found)}, expected {list(wanted)}"
        assert all(
            map(_values_match, found.values(), wanted.values())
        ), f"{found}, expected {wanted}"


def _arrow_schema(column_types: dict[str, str]) -> pa.Schema:
    return pa.schema(
        {name: _ARROW_TYPES[dtype] for name, dtype in column_types.items()}
    )


def _sort_key(row) -> list:
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [(type(value).__name__, value) for value in floats_last]


def _values_match(found, wanted) -> bool:
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted
