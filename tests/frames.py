"""Comparing Spark results with DuckDB results: views over the test tables and row normalisation."""

from __future__ import annotations

import math
import os

TABLES = [
    "event_log", "created_events", "shipped_events", "invoice_events", "session_partials", "session_changes",
    "events", "orders", "lineitem",
]


def duck(data_dir: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _cell(x):
    import pandas as pd

    if x is None or x is pd.NA or x is pd.NaT:
        return None
    if isinstance(x, float):
        if math.isnan(x):
            return None
        if x.is_integer():
            return int(x)
    if hasattr(x, "to_pydatetime"):
        x = x.to_pydatetime()
    if hasattr(x, "tzinfo") and hasattr(x, "timestamp") and hasattr(x, "hour"):
        import datetime as dt

        if x.tzinfo is None:
            x = x.replace(tzinfo=dt.timezone.utc)
        return round(x.timestamp() * 1_000_000)
    if hasattr(x, "item"):
        return _cell(x.item())
    if isinstance(x, (bytes, bytearray, memoryview)):
        return bytes(x)
    return x


def rows_of(pdf, cols) -> list[tuple]:
    """Rows as comparable tuples: timestamps as epoch microseconds, NaN as None, integral floats as ints."""
    out = [tuple(_cell(v) for v in r) for r in pdf[cols].itertuples(index=False, name=None)]
    return sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, ref_pdf, cols=None):
    got = spark_df.toPandas()
    cols = cols or list(got.columns)
    a, b = rows_of(got, cols), rows_of(ref_pdf, cols)
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in result: {list(sa - sb)[:3]}; "
            f"only expected: {list(sb - sa)[:3]}"
        )
    return len(a)


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


BASE_MS = 1_704_067_200_000  # 2024-01-01T00:00:00Z; scenario times are offsets from it

ORDER_TABLE_DDL = {
    "created_events": "seq BIGINT, key STRING, ts TIMESTAMP, correlationId STRING, someField1 STRING, timestamp BIGINT",
    "shipped_events": "seq BIGINT, key STRING, ts TIMESTAMP, correlationId STRING, someField2 STRING, timestamp BIGINT",
    "invoice_events": "seq BIGINT, key STRING, ts TIMESTAMP, correlationId STRING, someField3 STRING, timestamp BIGINT",
}


def write_order_tables(spark, folder: str, events: list[tuple]) -> str:
    """Write the three order tables from ``(table, key, offset_ms, correlationId, field)`` rows in arrival order.

    ``seq`` follows the list order; ``ts`` is the base time plus the offset.
    """
    import datetime as dt

    rows = {t: [] for t in ORDER_TABLE_DDL}
    for seq, (table, key, ms, cid, field) in enumerate(events, start=1):
        ts = dt.datetime.fromtimestamp((BASE_MS + ms) / 1000, tz=dt.timezone.utc)
        rows[table].append((seq, key, ts, cid, field, BASE_MS + ms))
    for table, ddl in ORDER_TABLE_DDL.items():
        spark.createDataFrame(rows[table], ddl).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def ms(ts) -> int:
    """Scenario offset in milliseconds of a timestamp."""
    import pandas as pd

    return int(pd.Timestamp(ts).value // 1_000_000) - BASE_MS
