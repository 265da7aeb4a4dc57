"""Check that jobs handle extreme timestamps: unset clocks report year 1, and some report 9999."""

import inspect
import re
from datetime import datetime, timedelta, timezone

import pytest

from loamline.__main__ import discover_jobs
from tests.tables import (
    at,
    make_decision_payload,
    make_envelope,
    event,
    message,
    make_reading,
    write_tables,
    zone,
)

EXTREME_TIMESTAMPS = [
    datetime(1, 1, 1, tzinfo=timezone.utc),
    datetime(9999, 12, 31, 23, 58, tzinfo=timezone.utc),
]
JOBS_READING_EVENTS = [
    job
    for job in discover_jobs().values()
    if re.search(r"data_dir}/(irrigation|zone)_events", inspect.getsource(job))
]


@pytest.fixture(scope="module")
def extreme_dir(tmp_path_factory):
    irrigation_events, zone_events = [], []
    for ts in EXTREME_TIMESTAMPS:
        year = str(ts.year)
        end_ts = ts + timedelta(minutes=1)
        ids = {"zone_id": "north", "cycle_id": year}
        irrigation_events += [
            event(f"start-{year}", "IrrigationStarted", ts, started_at=ts, **ids),
            event(
                f"finish-{year}",
                "IrrigationFinished",
                end_ts,
                finished_at=end_ts,
                **ids,
            ),
            event(
                f"no-{year}",
                "IrrigationRejected",
                ts,
                rejected_at=ts,
                reason="ANY",
                **ids,
            ),
        ]
        limits = {"min_moisture": 35.0, "max_moisture": 50.0}
        zone_events += [
            event(f"new-{year}", "ZoneRegistered", ts, zone_id="north", hectares=1.0),
            event(
                f"limits-{year}", "ZoneSlaLimitsUpdated", ts, zone_id="north", **limits
            ),
        ]
    tables = {
        "irrigation_events": irrigation_events,
        "zone_events": zone_events,
        "zones": [zone("north")],
        "soil_readings": [make_reading(n, at(n)) for n in range(3)],
        "decision_messages": [
            message(1, at(0), make_envelope("a", "Any", make_decision_payload()))
        ],
    }
    return write_tables(tmp_path_factory.mktemp("extreme"), tables)


@pytest.mark.parametrize("job", JOBS_READING_EVENTS, ids=lambda job: job.__name__)
def test_job_completes_with_extreme_timestamps(spark, extreme_dir, job):
    job(spark, extreme_dir).write.format("noop").mode("overwrite").save()
