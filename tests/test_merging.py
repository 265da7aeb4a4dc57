"""Test jobs that merge topics by timestamp when one topic lags by hours or is idle."""

import random
import time
from collections import Counter
from datetime import timedelta

import pytest
from loamline.streaming import expected_sql, farm_control, timeline, watchdog
from tests.comparison import assert_same_rows, run_query, collect_rows
from tests.streams import (
    split_by_fractions,
    write_ordered_deliveries,
    read_payloads,
    make_start_decision,
)
from tests.tables import append_file, at, event, message, format_rfc3339, status

AHEAD, BEHIND = (0.9,), (0.1, 0.45)


@pytest.mark.parametrize("decisions, statuses", [(AHEAD, BEHIND), (BEHIND, AHEAD)])
def test_irrigation_outcomes_are_independent_of_topic_lag(
    spark, tmp_path, awkward_tables, decisions, statuses
):
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for table, fractions in {
        "decision_messages": decisions,
        "zone_status_updates": statuses,
    }.items():
        write_ordered_deliveries(
            data_dir, table, split_by_fractions(awkward_tables[table], fractions)
        )

    outcomes_df = farm_control.irrigation_control_stream(
        spark, data_dir, output_dir, finish=True, maxFilesPerTrigger=1
    )

    expected = run_query(data_dir, expected_sql.IRRIGATION_CONTROL_STREAM)
    assert_same_rows(collect_rows(outcomes_df), expected)
    input_rows = (
        awkward_tables["decision_messages"] + awkward_tables["zone_status_updates"]
    )
    max_received_at = max(row["received_at"] for row in input_rows)
    events = read_payloads(spark, f"{output_dir}/irrigation.events.v1")
    finish_events = [row for row in events if row["type"] == "IrrigationFinished"]
    assert Counter(
        (row["zoneId"], row["chain"], row["finishedAt"]) for row in finish_events
    ) == Counter(
        (row["zone_id"], row["correlation_id"], format_rfc3339(row["cycle_end"]))
        for row in expected
        if row["outcome"] == "STARTED" and row["cycle_end"] <= max_received_at
    )
    started_cycle_ids = {
        row["cycleId"] for row in events if row["type"] == "IrrigationStarted"
    }
    assert {row["cycleId"] for row in finish_events} < started_cycle_ids


def test_decisions_are_buffered_until_status_topic_catches_up(spark, tmp_path):
    dirs = [str(tmp_path / "in"), str(tmp_path / "out")]
    append_file(
        dirs[0],
        "decision_messages",
        [make_start_decision(n, at(n)) for n in (10, 70, 200)],
    )
    append_file(dirs[0], "zone_status_updates", [status(1, at(0)), status(2, at(20))])
    outcomes_df = farm_control.irrigation_control_stream(spark, *dirs)
    assert [row.outcome for row in outcomes_df.collect()] == ["STARTED"]

    append_file(
        dirs[0], "zone_status_updates", [status(3, at(50), True), status(4, at(150))]
    )
    outcomes_df = farm_control.irrigation_control_stream(spark, *dirs).orderBy(
        "decided_at"
    )

    assert [row.outcome for row in outcomes_df.collect()] == [
        "STARTED",
        "ZONE_UNDER_MAINTENANCE",
    ]


def test_timeline_feed_is_independent_of_topic_lag(spark, tmp_path, awkward_tables):
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for table, fractions in zip(
        timeline.SOURCE_ORDER, [BEHIND, AHEAD, (0.3, 0.35, 0.8)]
    ):
        write_ordered_deliveries(
            data_dir, table, split_by_fractions(awkward_tables[table], fractions)
        )

    feed_df = timeline.zone_timeline_stream(
        spark, data_dir, output_dir, finish=True, maxFilesPerTrigger=1
    )

    entries = collect_rows(feed_df)
    assert_same_rows(entries, run_query(data_dir, expected_sql.ZONE_TIMELINE_STREAM))
    rejected_rows = collect_rows(spark.read.parquet(f"{output_dir}/set_aside"))
    assert {row["cause"] for row in rejected_rows} == {"NO_ZONE"}
    output_rows = collect_rows(spark.read.parquet(f"{output_dir}/feed")) + rejected_rows
    assert Counter(
        (row["row_id"], row["message_value"])
        for row in output_rows
        if row["source_table"] == "decision_messages"
    ) == Counter(
        (m["message_id"], m["message_value"])
        for m in awkward_tables["decision_messages"]
    )


def make_boundary_chains():
    """Generate decisions with start and finish events on, or 1 microsecond off, the time bounds."""
    rng, decisions, events = random.Random(4), [], []
    for n in range(20_000, 20_300):
        decisions.append(make_start_decision(n, occurred_at := at(rng.randrange(300))))
        for phase, delays in (
            ("Started", [-60, 0, 300]),
            ("Finished", [0, 1800, 3600, 9000]),
        ):
            occurred_at += timedelta(
                seconds=rng.choice(delays), microseconds=rng.randint(-1, 1)
            )
            id_and_type = f"{phase}-{n}", f"Irrigation{phase}"
            events += [event(*id_and_type, occurred_at, f"chain-{n}")] * rng.choice(
                [0, 1, 1, 1, 2]
            )
    return decisions, events


def test_watchdog_chains_are_independent_of_event_lag(spark, tmp_path, awkward_tables):
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    decisions, events = make_boundary_chains()
    decisions += awkward_tables["decision_messages"]
    events += awkward_tables["irrigation_events"]
    write_ordered_deliveries(
        data_dir, "decision_messages", split_by_fractions(decisions, AHEAD)
    )
    write_ordered_deliveries(
        data_dir,
        "irrigation_events",
        split_by_fractions(events, (0.3, 0.7), "occurred_at"),
    )

    chains_df = watchdog.cycle_watchdog_stream(
        spark, data_dir, output_dir, finish=True, maxFilesPerTrigger=1
    )

    expected = run_query(data_dir, expected_sql.CYCLE_WATCHDOG_STREAM)
    assert_same_rows(collect_rows(chains_df), expected)
    alerts = read_payloads(spark, f"{output_dir}/alerts.irrigation.v1")
    overdue_ids = [row["event_id"] for row in expected if row["status"] == "OVERDUE"]
    assert overdue_ids and Counter(alert["decisionId"] for alert in alerts) == Counter(
        overdue_ids
    )

    def matches_chain(row, chain):
        if row["correlation_id"] != chain["correlation_id"]:
            return False
        if row["event_type"] == "IrrigationFinished":
            return chain["started_at"] <= row["occurred_at"] <= chain["due_at"]
        return -60 <= (row["occurred_at"] - chain["decided_at"]).total_seconds() <= 300

    unmatched_ids = {
        row["event_id"]
        for row in events
        if row["event_type"] in ("IrrigationStarted", "IrrigationFinished")
        and not any(matches_chain(row, chain) for chain in expected)
    }
    rejected_rows = spark.read.parquet(f"{output_dir}/set_aside").collect()
    assert Counter(row.event_id for row in rejected_rows) == Counter(unmatched_ids)
    counts = spark.read.parquet(f"{output_dir}/set_aside_counts").collect()
    assert sum(row["count"] for row in counts) == len(unmatched_ids)


def test_overdue_cycle_alerts_mid_stream_and_is_evicted_from_state(spark, tmp_path):
    dirs = [str(tmp_path / name) for name in ("in", "out", "state")]

    def run_until(minute, *rows):
        """Append the events plus a heartbeat on both topics to advance time, then run the job."""
        append_file(dirs[0], "decision_messages", [message(minute, at(minute), None)])
        append_file(
            dirs[0], "irrigation_events", [*rows, event(str(minute), "Any", at(minute))]
        )
        chains_df = watchdog.cycle_watchdog_stream(spark, *dirs)
        alerts = read_payloads(spark, f"{dirs[1]}/alerts.irrigation.v1")
        return chains_df.select("status", "late_finishes").collect(), [
            row["dueAt"] for row in alerts
        ]

    append_file(dirs[0], "decision_messages", [make_start_decision(1, at(0))])
    start_event = event("start", "IrrigationStarted", at(1), "chain-1")
    assert run_until(61, start_event) == ([("RUNNING", 0)], [])
    assert run_until(200) == ([("OVERDUE", 0)], [format_rfc3339(at(61))])

    finish_event = event("finish", "IrrigationFinished", at(500), "chain-1")
    assert run_until(600, finish_event, finish_event) == (
        [("OVERDUE", 1)],
        [format_rfc3339(at(61))],
    )
    state_rows = spark.read.parquet(f"{dirs[2]}/recent/0").collect()
    assert [row.event_id for row in state_rows] == ["finish"]
