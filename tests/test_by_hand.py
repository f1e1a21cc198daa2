"""Test jobs on small synthetic inputs against results computed by hand, independently of any SQL."""

from datetime import date

import pytest

from salesflow.jobs import JOBS
from salesflow.monitoring.series import (
    ERROR_COUNTER,
    POLL_TIME,
    RUNNING_RATIO,
    WRITE_COUNTER,
)
from tests import awkward
from tests import brute_force as bf
from tests.support import assert_rows_equal, at


def samples(**series):
    metric_names = {
        "writes": WRITE_COUNTER,
        "errors": ERROR_COUNTER,
        "polls": POLL_TIME,
    }
    rows = [
        (
            at(seconds=second),
            metric_names.get(name, RUNNING_RATIO),
            "c",
            "0",
            float(value),
        )
        for name, points in series.items()
        for second, value in points
    ]
    return {"metric_samples": rows}


def make_sales_tables(*entries):
    rows = [
        (
            n,
            invoice,
            salesman,
            "Aster",
            "XA",
            "PROCESSED",
            amount,
            bf.to_epoch_millis(at(days=day)),
        )
        for n, (invoice, salesman, day, amount) in enumerate(entries)
    ]
    return {"stored_results": rows}


def make_lineage_event(hour, inputs, outputs):
    dataset_lists = (
        [{"namespace": "n", "name": name, "fields": None} for name in names]
        for names in (inputs, outputs)
    )
    return "run", "START", at(hours=hour), "n", "job", *dataset_lists


def march_date(day):
    return date(2025, 3, day)


CASES = {
    # The write counter rises by 20, resets to 5 and rises by 5 in 40 seconds. One error sample gives no rate.
    "connector_dashboard": (
        samples(
            writes=[(0, 10), (15, 30), (30, 5), (40, 10), (60, 99)],
            errors=[(0, 1)],
            polls=[(10, 7), (50, 3), (50, 4)],
            ratio=[(5, 0.5), (55, "nan")],
        ),
        [
            ("c", "0", at(), 0.75, None, 4.0, 0.5),
            ("c", "0", at(minutes=1), *[None] * 4),
        ],
    ),
    "connector_incidents": (
        samples(errors=[(0, 5), (15, 7), (75, 1), (90, 1), (151, 4)]),
        [
            ("c", "0", at(), at(seconds=75), "errors", 2, 3.0),
            ("c", "0", at(seconds=90), at(seconds=151), "silent", 1, 3.0),
        ],
    ),
    # 9 is exactly 3x the median of 1 to 5, so it is not a spike; 11 exceeds 3x the next median (3.5).
    "poll_time_spikes": (
        samples(polls=enumerate([1, 2, 3, 4, 5, 9, 11])),
        [("c", "0", at(seconds=6), 11.0, 3.5, 6)],
    ),
    "metric_downsample": (
        samples(polls=[(0, 1), (0, 8), (100, 1), (299, 3), (300, 6)]),
        [
            (POLL_TIME, "c", "0", at(), 3, 1.0, 8.0, 4.0, 3.0),
            (POLL_TIME, "c", "0", at(minutes=5), 1, 6.0, 6.0, 6.0, 6.0),
        ],
    ),
    "lineage_catalog_stream": (
        {
            "lineage_events": [
                make_lineage_event(5, ["a", "a", None], []),
                make_lineage_event(1, ["a"], ["a"]),
            ]
        },
        [
            ("n", "job", "input", "n", "a", at(hours=1), at(hours=5)),
            ("n", "job", "output", "n", "a", at(hours=1), at(hours=1)),
        ],
    ),
    "best_salesman_per_country": (
        make_sales_tables(
            ("1", "Ann", 0, 0.1),
            ("2", "Ann", 0, 0.2),
            ("3", "Bo", 0, 0.3),
            ("4", "Cy", 0, 0.2),
        ),
        [("XA", "Ann", 0.3, 2, 0.8, 0.375), ("XA", "Bo", 0.3, 1, 0.8, 0.375)],
    ),
    "sales_rollup": (
        make_sales_tables(
            ("1", "Ann", 0, 1.0), ("1", "Ann", 0, 2.0), (None, None, 0, 4.0)
        ),
        [
            ("all", None, None, None, 3, 1, 7.0),
            ("country", "XA", None, None, 3, 1, 7.0),
            ("city", "XA", "Aster", None, 3, 1, 7.0),
            ("salesman", "XA", "Aster", "Ann", 2, 1, 3.0),
            ("salesman", "XA", "Aster", None, 1, 0, 4.0),
        ],
    ),
    "city_sales_daily_trend": (
        make_sales_tables(("1", "Ann", 0, 1.5), ("2", "Ann", 7, 2.0)),
        [
            ("Aster", march_date(1), 1, 1.5, 1.5, 1.5),
            *(("Aster", march_date(day), 0, 0.0, 1.5, 1.5) for day in range(2, 8)),
            ("Aster", march_date(8), 1, 2.0, 2.0, 3.5),
        ],
    ),
    "salesman_monthly_rank": (
        make_sales_tables(
            ("1", "Al", 0, 5.0),
            ("2", "Bo", 0, 5.0),
            ("3", "Cy", 30, 1.0),
            ("4", "Cy", 31, 2.0),
        ),
        [
            ("XA", march_date(1), "Al", 5.0, 1, None, None),
            ("XA", march_date(1), "Bo", 5.0, 1, None, None),
            ("XA", march_date(1), "Cy", 1.0, 3, None, None),
            ("XA", date(2025, 4, 1), "Cy", 2.0, 1, 3, 2),
        ],
    ),
    "topic_delivery_health": (
        {
            "invoice_messages": [
                (n, None, "", at(hours=h)) for n, h in [(0, 3), (1, 1), (4, 25)]
            ]
        },
        [
            ("invoice_messages", march_date(1), 2, 1, 7200.0, 0),
            ("invoice_messages", march_date(2), 1, 0, 0.0, 2),
        ],
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_computed_result(spark, tmp_path, name):
    tables, expected = CASES[name]
    assert_rows_equal(JOBS[name](spark, awkward.write(tmp_path, tables)), expected)
