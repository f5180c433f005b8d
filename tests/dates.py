"""Dates that the tests run the reports for; the reference SQL states the same ones."""

from __future__ import annotations

import datetime as dt
import inspect
from collections.abc import Callable

from spendlens.config import RunDates

RUN = RunDates(today=dt.date(2025, 3, 1), since=dt.date(2024, 11, 1), load_time=dt.datetime(2025, 3, 1, 4))
RANGES = {
    "rollup_backfill": {
        "first": dt.date(2025, 1, 25),
        "last": dt.date(2025, 2, 28),
        "preloaded": (dt.date(2025, 2, 1), dt.date(2025, 2, 3)),
    },
    "rollup_property_guard": {"first_run": dt.datetime(2025, 1, 15), "second_run": dt.date(2025, 3, 1)},
    "rolling_client_kpis": {"first": dt.date(2024, 12, 1), "last": dt.date(2025, 2, 28)},
    "location_metrics_backfill": {"start": dt.date(2024, 12, 10), "end": dt.date(2024, 12, 31)},
}


def dates_for(job: Callable) -> dict:
    """The date arguments that a job takes, fixed to the span of the tables."""
    run = {"run": RUN} if "run" in inspect.signature(job).parameters else {}
    return run | RANGES.get(job.__name__, {})
