"""Helpers for feeding tables to streaming queries in batches and reading their output."""

import json
import os
from pathlib import Path

from tests.tables import append_file, make_decision_payload, make_envelope, message


def write_ordered_deliveries(data_dir, table, batches):
    """Write one file per batch, with increasing mtimes so a file stream reads them in order."""
    for rows in batches:
        append_file(data_dir, table, rows)
    files = sorted((Path(data_dir) / f"{table}.parquet").iterdir())
    base_mtime = files[0].stat().st_mtime
    for i, path in enumerate(files):
        os.utime(path, (base_mtime + i, base_mtime + i))


def split_by_fractions(rows, fractions, time="received_at"):
    """Sort rows by ``time`` and split at cumulative fractions, even between equal timestamps."""
    sorted_rows = sorted(rows, key=lambda row: row[time])
    bounds = [0, *(int(fraction * len(rows)) for fraction in fractions), len(rows)]
    return [sorted_rows[start:end] for start, end in zip(bounds, bounds[1:])]


def to_epoch_micros(time):
    return round(time.timestamp() * 1_000_000)


def make_start_decision(message_id, time, zone_id="north"):
    payload = make_decision_payload(zone_id=zone_id)
    return message(
        message_id,
        time,
        make_envelope(f"event-{message_id}", "Any", payload, f"chain-{message_id}"),
    )


def read_payloads(spark, topic_dir):
    """Read message payloads, adding the event type (``type``) and correlation ID (``chain``)."""
    messages = (
        spark.read.schema("message_value string").parquet(str(topic_dir)).collect()
    )
    return [
        {
            "type": envelope["eventType"],
            "chain": envelope["correlationId"],
            **envelope["payload"],
        }
        for envelope in (json.loads(row.message_value) for row in messages)
    ]


def get_file_mtimes(directory):
    """Return the mtime of every file under a directory, for asserting that nothing was modified."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }
