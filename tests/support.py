"""Helpers for building small test inputs and comparing results."""

import json
import math
import os
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from salesflow.schemas import MESSAGES_SCHEMA
from tests.brute_force import Tables

START = datetime(2025, 3, 1, tzinfo=UTC)


def at(**delta):
    return START + timedelta(**delta)


def load_stored_tables(name):
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], name))


def make_df(spark, schema, rows):
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def messages(spark, *entries):
    """Build a topic DataFrame from (arrival hour, payload) pairs; payloads are text or JSON values."""
    rows = [
        (offset, f"key-{offset}", to_payload(payload), at(hours=hour))
        for offset, (hour, payload) in enumerate(entries)
    ]
    return make_df(spark, MESSAGES_SCHEMA, rows)


def to_payload(value):
    return value if value is None or isinstance(value, str) else json.dumps(value)


def make_soap_envelope(header="", **fields):
    body = "".join(
        f"<w:{name}>{escape(text)}</w:{name}>" for name, text in fields.items() if text
    )
    return (
        f'<s:Envelope xmlns:s="urn:test:envelope" xmlns:w="urn:test:sellers">'
        f"<s:Header>{header}</s:Header>"
        f"<s:Body><w:SubmitSellerRequest>{body}</w:SubmitSellerRequest></s:Body></s:Envelope>"
    )


@contextmanager
def settings(spark, changed):
    original_conf = {name: spark.conf.get(name) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def collect_dicts(df):
    return df.toArrow().to_pylist()


def collect_tuples(df):
    return [tuple(row.values()) for row in collect_dicts(df)]


def assert_rows_equal(df, expected):
    """Assert that the rows match as multisets (ignoring order), with a small float tolerance."""
    actual = sorted(collect_tuples(df), key=_row_sort_key)
    expected = sorted(map(tuple, expected), key=_row_sort_key)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected)


def _row_sort_key(row):
    floats_last = sorted(row, key=lambda value: isinstance(value, float))
    return [
        f"{value + 0.0:.9g}" if isinstance(value, float) else _normalized_repr(value)
        for value in floats_last
    ]


def _normalized_repr(value):
    is_tz_aware = isinstance(value, datetime) and value.tzinfo
    return repr(value.astimezone(UTC) if is_tz_aware else value)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-9)
    return _normalized_repr(got) == _normalized_repr(wanted)
