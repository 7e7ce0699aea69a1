"""Comparison helpers: DuckDB oracles, brute-force readers and row-set equality."""

from __future__ import annotations

import datetime
import json
import math
from collections import Counter

import duckdb

TABLES = ("movie_docs", "movie_lines", "corpus_lines", "rating_events")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def rows_of(df) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(spark_rows: Counter, expected: Counter):
    missing = expected - spark_rows
    extra = spark_rows - expected
    assert not missing and not extra, (
        f"missing {len(missing)}: {list(missing)[:5]}; extra {len(extra)}: {list(extra)[:5]}")


class _Raw(str):
    """A JSON number kept as written."""


def _refuse(name):
    raise ValueError(name)


_DECODER = json.JSONDecoder(parse_float=_Raw, parse_int=_Raw, parse_constant=_refuse)


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return str(v)
    if v is True:
        return "true"
    if v is False:
        return "false"
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _rating(v):
    if v is None or isinstance(v, bool) or isinstance(v, (dict, list)):
        return None
    try:
        return float(str(v).strip())
    except ValueError:
        return None


def parse_movie_line(line: str):
    """A JSON Lines movie document read the slow, obvious way; None when rejected."""
    s = line.lstrip(" \t\r\n")
    if not s.startswith("{"):
        return None
    try:
        obj, _ = _DECODER.raw_decode(s)
    except ValueError:
        return None
    ratings = obj.get("ratings")
    if not isinstance(ratings, list):
        return None
    if any(e is not None and not isinstance(e, dict) for e in ratings):
        return None
    entries = [None if e is None else (_text(e.get("userId")), _rating(e.get("rating")))
               for e in ratings]
    return {"movie_id": _text(obj.get("_id")), "title": _text(obj.get("title")), "ratings": entries}


def landing_documents(con) -> list[tuple[int, dict]]:
    out = []
    for line_id, value in con.execute("SELECT line_id, value FROM movie_lines").fetchall():
        doc = parse_movie_line(value)
        if doc is not None:
            out.append((line_id, doc))
    return out
