"""Helpers for building small test inputs and comparing results. All trips here are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from triplake.schema import MESSAGE, STORED_TRIP, TRIP_COLUMNS
from triplake.sources.tables import TABLES, table_path

NAN, INF = float("nan"), float("inf")

NO_BROADCAST_CONF = {
    "spark.triplake.broadcastLimitBytes": "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

at = datetime.fromisoformat


def delivered(key="k", time="2014-03-08 19:04:27 UTC", **changes):
    """Build a typical raw city trip with its pickup time as a string."""
    values = (key, 9.5, time, -73.985, 40.755, -73.955, 40.775, 1)
    return dict(zip(TRIP_COLUMNS, values)) | changes


def make_stored_trip(key="k", time="2014-03-08 19:04:27", **changes):
    """Build a typical city trip with a parsed pickup timestamp."""
    return delivered(key, at(time) if isinstance(time, str) else time, **changes)


def make_message(offset, content, sent_at="2014-03-08 19:30:00"):
    """Build a message from a trip dict (serialised as JSON) or a raw payload string."""
    payload = json.dumps(content) if isinstance(content, dict) else content
    return {"topic_offset": offset, "sent_at": at(str(sent_at)), "payload": payload}


def csv_line(trip):
    """Format a raw trip as a CSV line."""

    def format_field(value):
        text = "" if value is None else str(value)
        return '"' + text.replace('"', '""') + '"' if set(text) & set(',"') else text

    return ",".join(format_field(trip[name]) for name in TRIP_COLUMNS)


def table(spark, rows, schema=STORED_TRIP):
    """Create a DataFrame from a list of dicts."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def create_messages_df(spark, *payloads):
    """Create a DataFrame with one message per payload, with offsets starting at 0."""
    return table(
        spark, [make_message(*entry) for entry in enumerate(payloads)], MESSAGE
    )


def write_parquet(path, rows, schema):
    """Write `rows` as one Parquet file, without Spark."""
    path = Path(path)
    path.parent.mkdir(parents=True, exist_ok=True)
    arrow_schema = schema if isinstance(schema, pa.Schema) else to_arrow_schema(schema)
    pq.write_table(pa.Table.from_pylist(rows, arrow_schema), path)


def write_data_folder(folder, **rows):
    """Write every table to `folder`. Tables not given in `rows` are written empty."""
    for name, schema in TABLES.items():
        write_parquet(table_path(folder, name), rows.get(name, []), schema)
    return str(folder)


def read_table_rows(data_dir, table_name):
    """Read a table from `data_dir` as a list of dicts."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def list_data_files(root):
    """Return the relative paths of all Parquet files under `root`."""
    return {str(path.relative_to(root)) for path in Path(root).rglob("*.parquet")}


def values(df, *columns):
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )
    return [value for (value,) in rows] if len(columns) == 1 else rows


def run_sql(data_dir, sql):
    """Run `sql` in DuckDB against the tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        # With a view, DuckDB would skip filters based on Parquet statistics that exclude NaN.
        for name in TABLES:
            connection.execute(
                f"CREATE TABLE {name} AS FROM '{table_path(data_dir, name)}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(df, expected):
    """Assert column names, types and rows match, ignoring row order and float rounding error."""
    actual = df.toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} != {expected.num_rows} rows"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        assert actual_col.is_null().equals(
            expected_col.is_null()
        ), f"The nulls of {name} differ"
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-8, atol=1e-9, err_msg=name
            )
        else:
            assert actual_col.equals(expected_col), f"The values of {name} differ"


def _sort_rows(rows):
    exact_keys = {
        field.name: rows[field.name]
        for field in rows.schema
        if field.type != pa.float64()
    }
    rounded_keys = {
        name: rows[name].cast(pa.float32(), safe=False)
        for name in rows.column_names
        if name not in exact_keys
    }
    keys = pa.table(exact_keys | rounded_keys)
    return rows.take(
        pc.sort_indices(keys, [(name, "ascending") for name in keys.column_names])
    )


def read_lake_as_pandas(data_dir):
    """Read stored trips into pandas, adding distance (`km`) and in-city and valid-fare flags."""
    lake = pd.read_parquet(table_path(data_dir, "lake_trips"))
    for endpoint, name in {
        "pickup": "starts_in_city",
        "dropoff": "ends_in_city",
    }.items():
        longitude = lake[f"{endpoint}_longitude"]
        latitude = lake[f"{endpoint}_latitude"]
        lake[name] = longitude.between(-74, -73) & latitude.between(40.5, 41)
    lake["in_city"] = lake.starts_in_city & lake.ends_in_city
    lake["priced"] = lake.in_city & lake.fare_amount.between(1, 250)

    x1, y1, x2, y2 = (
        np.radians(lake[name].where(lake.in_city)) for name in TRIP_COLUMNS[3:7]
    )
    haversine = (
        np.sin((y2 - y1) / 2) ** 2
        + np.cos(y1) * np.cos(y2) * np.sin((x2 - x1) / 2) ** 2
    )
    return lake.assign(km=2 * 6371 * np.arcsin(np.sqrt(haversine)))
