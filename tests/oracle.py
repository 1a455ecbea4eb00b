"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb

TABLES = ["behavior_lines", "access_log_records", "marketing_events", "visitor_count_store"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def spark_rows_view(con: duckdb.DuckDBPyConnection, df) -> str:
    """Write ``df`` to Parquet and expose it to DuckDB as view ``result``."""
    out = tempfile.mkdtemp(prefix="clickpulse-result-")
    df.write.mode("overwrite").parquet(out)
    files = glob.glob(os.path.join(out, "*.parquet"))
    if files:
        con.execute(f"CREATE OR REPLACE VIEW result AS SELECT * FROM read_parquet('{out}/*.parquet')")
    else:
        cols = ", ".join(f"NULL::{_duck_type(f.dataType.simpleString())} AS {f.name}" for f in df.schema.fields)
        con.execute(f"CREATE OR REPLACE VIEW result AS SELECT {cols} WHERE false")
    return out


def _duck_type(spark_type: str) -> str:
    return {"bigint": "BIGINT", "int": "INTEGER", "string": "VARCHAR", "timestamp": "TIMESTAMPTZ",
            "date": "DATE", "boolean": "BOOLEAN", "double": "DOUBLE"}.get(spark_type, "VARCHAR")


def assert_same_rows(df, sql: str, data_dir: str) -> int:
    """Assert that ``df`` and ``sql`` hold the same multiset of rows; return the row count."""
    con = duck(data_dir)
    spark_rows_view(con, df)
    cols = ", ".join(f'"{c}"' for c in df.columns)
    con.execute(f"CREATE OR REPLACE VIEW expected AS SELECT {cols} FROM ({sql})")
    missing = con.execute(f"SELECT count(*) FROM (SELECT {cols} FROM expected EXCEPT ALL SELECT {cols} FROM result)").fetchall()[0][0]
    extra = con.execute(f"SELECT count(*) FROM (SELECT {cols} FROM result EXCEPT ALL SELECT {cols} FROM expected)").fetchall()[0][0]
    total = con.execute("SELECT count(*) FROM expected").fetchall()[0][0]
    if missing or extra:
        sample_missing = con.execute(f"SELECT {cols} FROM expected EXCEPT ALL SELECT {cols} FROM result LIMIT 5").fetchall()
        sample_extra = con.execute(f"SELECT {cols} FROM result EXCEPT ALL SELECT {cols} FROM expected LIMIT 5").fetchall()
        raise AssertionError(
            f"{missing} expected rows missing, {extra} unexpected rows (of {total});"
            f" missing e.g. {sample_missing}; unexpected e.g. {sample_extra}"
        )
    return total
