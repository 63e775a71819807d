"""Test helpers for building input tables and comparing results."""

from __future__ import annotations

import io
import math
import zipfile
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from mentionmesh.sources.tables import SCHEMAS, table_path

_ARROW_TYPES = {
    "STRING": pa.string(),
    "BINARY": pa.binary(),
    "BOOLEAN": pa.bool_(),
    "INT": pa.int32(),
    "BIGINT": pa.int64(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
}


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after 2024-03-29 00:00:00 UTC."""
    return datetime(2024, 3, 29, tzinfo=UTC) + timedelta(seconds=seconds)


def make_record(
    person_mentions: str = "", fields: dict[int, str] | None = None, width: int = 27
) -> str:
    """Build a valid tab-separated record with the given person mentions and ``fields`` overrides by index."""
    values = {
        0: "r1",
        1: "20240329000000",
        2: "1",
        3: "daily.example",
        12: person_mentions,
        **(fields or {}),
    }
    return "\t".join(values.get(index, "") for index in range(width))


def make_zip(
    entries: dict[str, str | bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in entries.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def make_arrow_table(data: list[tuple], ddl: str) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[sql_type])
        for column, sql_type in map(str.split, ddl.split(","))
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in data], schema)


def make_df(spark, data: list[tuple], ddl: str):
    """Create a DataFrame from flat rows, using Arrow so that evaluating it never needs a Python worker."""
    return spark.createDataFrame(make_arrow_table(data, ddl))


def append_rows(data_dir: Path | str, **tables: list[tuple]) -> str:
    """Append one Parquet file to each named table in ``data_dir``. Other missing tables are created empty."""
    for name, ddl in SCHEMAS.items():
        table_dir = Path(table_path(str(data_dir), name))
        if name in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            part_file = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
            # Streaming queries ignore hidden files, so writing to one and renaming it prevents partial reads.
            pq.write_table(
                make_arrow_table(tables.get(name, []), ddl), table_dir / ".incoming"
            )
            (table_dir / ".incoming").rename(part_file)
    return str(data_dir)


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return _arrow_to_rows(pq.read_table(table_path(data_dir, name)))


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.register(name, pq.read_table(table_path(data_dir, name)))
        return pa.table(connection.sql(sql))


def query_rows(data_dir: str, sql: str) -> list[tuple]:
    return _arrow_to_rows(run_sql(data_dir, sql))


def rows(df) -> list[tuple]:
    """Collect a DataFrame as plain tuples in a deterministic order."""
    return sorted(_arrow_to_rows(df.toArrow()), key=_sort_key)


def assert_rows(df, expected) -> None:
    """Assert that ``df`` has the expected rows in any order, comparing floats to nine significant digits."""
    actual = rows(df)
    expected = sorted(map(_normalize_value, expected), key=_sort_key)
    for found, wanted in zip(actual, expected):
        assert _close(found, wanted), f"found {found!r}, wanted {wanted!r}"
    assert len(actual) == len(expected)


def assert_matches_sql(df, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert df.columns == expected.column_names
    assert_rows(df, _arrow_to_rows(expected))


def _arrow_to_rows(table: pa.Table) -> list[tuple]:
    return [
        _normalize_value(row)
        for row in zip(*(column.to_pylist() for column in table.columns))
    ]


def _normalize_value(value):
    if isinstance(value, dict):
        return _normalize_value(tuple(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> list:
    keys = [
        (value is not None, repr(value) if isinstance(value, tuple) else value)
        for value in row
    ]
    return [
        (not_null, round(value, 6)) if isinstance(value, float) else (not_null, value)
        for not_null, value in keys
    ]


def _close(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return found == wanted or (
            len(found) == len(wanted) and all(map(_close, found, wanted))
        )
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-13)
    return found == wanted
