"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

import datetime as dt
import glob
import math
import os

import duckdb


def data_dir(name: str) -> str:
    """The folder of the test tables at one scale."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck_rows(source_dir: str, sql: str):
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, places) + 0.0
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if hasattr(v, "__int__") and type(v).__name__ == "Decimal":
        return float(v)
    return v


def normalised(rows, places=6):
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def assert_same(df, source_dir: str, sql: str, places: int = 6, columns=None):
    cols, expected = duck_rows(source_dir, sql)
    got_df = df.select(*(columns or cols))
    got = [tuple(r) for r in got_df.collect()]
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    g, e = normalised(got, places), normalised(expected, places)
    bad = [(a, b) for a, b in zip(g, e) if a != b]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
