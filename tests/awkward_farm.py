"""Five hours of farm data dominated by ties, boundary values and invalid records.

All data is synthetic, including the corrupted JSON and CSV. The keys are skewed: about a third
of the rows belong to the zone, sensor or event chain named ``hot``.
"""

import json
import random
from datetime import timedelta

from tests.tables import (
    CSV_HEADER,
    at,
    make_sensor_check,
    make_decision_payload,
    make_envelope,
    event,
    forecast,
    make_forecast_payload,
    message,
    make_reading,
    make_reading_payload,
    format_rfc3339,
    status,
    zone,
)

NAN = float("nan")
ZONES = [
    # A line of zones, each a neighbour of the next.
    *[zone(f"row-{n}", -16.0, -53.0 + 0.0125 * n, n == 1, n != 2) for n in range(8)],
    *[zone(name, -16.009, -53.0) for name in ("hot", "twin", "mute twin")],
    # A cluster of zones that straddles the neighbour radius around "ALL".
    *[zone(f"crowd-{n}", 0.01348 + 0.000001 * n**2, 0.0) for n in range(6)],
    zone("ALL", 0.0, 0.0),
    zone("east", 10.0, 179.999),
    zone("west", 10.0, -179.999, maintenance=True, volume=False),
    zone("pole", 89.999, 0.0),
    zone("over the pole", 89.999, 180.0),
    zone("nowhere", None, 3.0),
    zone("not a number", NAN, 3.0),
]
ZONES_WITHOUT_READINGS = {
    "row-3",
    "row-4",
    "row-5",
    "row-7",
    "mute twin",
    "over the pole",
}
ZONES_WITHOUT_READINGS |= {f"crowd-{n}" for n in range(5)}
ZONES_WITH_READINGS = [
    row["zone_id"] for row in ZONES if row["zone_id"] not in ZONES_WITHOUT_READINGS
]
MALFORMED_LINES = [
    "a,b,1,2",
    "a,b,1,2,3,4",
    'a"b,c,1,2,3',
    '"a"b,c,1,2,3',
    '"a,b,1,2,3',
    "a,b, 1,2,3",
    "a,b,1,,3",
    "a,b,NaN,2,3",
    " ",
    CSV_HEADER,
]


class EdgeCaseFarmGenerator:
    """Generates random edge-case rows, with one method named after each table."""

    def __init__(self, seed):
        self.rng = random.Random(seed)

    def often(self, default, *alternatives, rate=0.1):
        return self.rng.choice(alternatives) if self.rng.random() < rate else default

    def any_of(self, *values):
        return self.rng.choice(values)

    def ids(self, count):
        return self.rng.sample(range(-count, 9 * count), count)

    def with_copies(self, rows):
        rows = rows + self.rng.choices(rows, k=len(rows) // 10) + [rows[0]] * 20
        return self.rng.sample(rows, len(rows))

    def zone_id(self):
        valid_id = self.often(self.any_of(*ZONES_WITH_READINGS), "hot", rate=0.3)
        return self.often(valid_id, "HOT", "hot ", " ", "zoné", "", None, rate=0.08)

    def sensor_id(self):
        valid_id = self.often(f"probe-{self.rng.randrange(5)}", "hot", rate=0.35)
        return self.often(valid_id, "", None, " ", 'é"\\\t', rate=0.06)

    def chain(self):
        valid_id = self.often(f"chain-{self.rng.randrange(150)}", "hot", rate=0.35)
        return self.often(valid_id, "", rate=0.02)

    def time(self):
        randrange = self.rng.randrange
        minute = self.any_of(randrange(300), randrange(110, 130), 30 * randrange(10))
        return at(
            minute,
            *self.any_of(
                (0, 0), (0, 0), (0, 1), (0, -1), (30, 0), (randrange(60), 2500)
            ),
        )

    def moisture(self):
        typical = self.any_of(
            round(self.rng.uniform(10, 60), 2), 35.0, 25.0, 34.9999996, 20.0
        )
        return self.often(typical, 0.0, 100.0, 0.15, 0.25, -0.1, 100.1)

    def stamp(self, time):
        naive_timestamp = f"{time:%Y-%m-%dT%H:%M:%S}"
        return self.often(
            format_rfc3339(time),
            f"{time + timedelta(hours=5, minutes=30):%Y-%m-%dT%H:%M:%S}+05:30",
            f"{naive_timestamp}.999999999Z",
            f"{naive_timestamp}-00:00",
            f"{naive_timestamp}Z\n",
            naive_timestamp,
            format_rfc3339(time).replace("T", " "),
            "2023-02-29T00:00:00Z",
            "2024-03-30T24:00:00Z",
            "1969-12-31T23:59:59.5Z",
            rate=0.2,
        )

    def damaged(self, fields, rate=0.15):
        fields = dict(fields)
        if self.rng.random() < rate:
            name = self.any_of(*fields)
            fields[name] = self.any_of(
                None, "7", "", 7, 7.5, True, [], {}, {"zoneId": "inner"}
            )
            if self.rng.random() < 0.25:
                del fields[name]
        if self.rng.random() < 0.05:
            name = self.any_of("extra", "odd.name", "ünï")
            fields[name] = self.any_of(None, "1", 1.5, [1], {}, False)
        return fields

    def as_text(self, fields):
        ensure_ascii = self.any_of(True, False)
        text = json.dumps(
            fields, indent=self.any_of(None, 1), ensure_ascii=ensure_ascii
        )
        malformed = [
            None,
            "",
            " ",
            "null",
            "[]",
            f"[{text}]",
            "7",
            text[:-1],
            text.replace('"', "'"),
        ]
        return self.often(text, *malformed, rate=0.06)

    def reading_body(self, time):
        age = timedelta(seconds=self.often(0, 60, 9000, -86400, rate=0.3))
        payload = make_reading_payload(
            self.moisture(),
            self.zone_id(),
            sensorId=self.sensor_id(),
            soilTemperatureCelsius=self.often(20, -10, 60, 60.5, 10.0),
            measuredAt=self.stamp(time - age),
        )
        return self.damaged(payload)

    def message(self, message_id, time, event_type, payload):
        shared_id = f"shared-{self.rng.randrange(20)}"
        event_id = self.often(f"event-{message_id}", "hot", "", shared_id, rate=0.15)
        event_type = self.often(event_type, event_type.lower(), "Other", rate=0.05)
        envelope = make_envelope(event_id, event_type, payload, self.chain())
        envelope |= {"occurredAt": self.stamp(time), "eventVersion": self.often(1, 2)}
        return message(
            message_id, time, self.as_text(self.damaged(envelope, rate=0.08))
        )

    def event(self, event_type, time, chain="chain", **payload):
        event_type = self.often(event_type, "Other", rate=0.03)
        row = event(str(self.rng.random()), event_type, time, chain, **payload)
        return self.often(row, row | {"payload": None}, rate=0.02)

    def zones(self):
        return ZONES

    def soil_readings(self):
        rows = []
        for reading_id in self.ids(3000):
            time = self.time()
            delay = self.often(
                0, -61, -60, 0.5, 30, 60, 600, 601, 3601, -3e7, 1e9, rate=0.4
            )
            temperature = round(self.rng.uniform(5, 35), 2)
            row = make_reading(
                reading_id,
                time,
                self.often(self.moisture(), None, NAN, rate=0.03),
                self.zone_id(),
                sensor_id=self.sensor_id(),
                temperature=self.often(
                    temperature, -10.0, 60.0, -0.04, 60.1, None, NAN
                ),
                measured_at=self.often(
                    time - timedelta(seconds=delay), None, rate=0.02
                ),
            )
            rows.append(row)
        # One sensor reports at a fixed interval, flatlines for long runs and switches zones.
        moisture, zone_id = 40.0, "hot"
        for n in range(600):
            moisture = self.often(moisture, 40.0, 41.0, rate=0.08)
            zone_id = self.often(zone_id, "hot", "twin", rate=0.05)
            rows.append(
                make_reading(
                    10**6 + n, at(seconds=30 * n), moisture, zone_id, sensor_id="sticky"
                )
            )
        return self.with_copies(rows)

    def forecast_updates(self):
        rows = []
        for update_id in self.ids(200):
            rain_prob = self.any_of(0, 40, 59, 60, 80, 140, None)
            row = forecast(update_id, self.time(), rain_prob, self.zone_id())
            row["forecast_temperature"] = self.often(25.0, None, NAN)
            row["window_hours"] = self.often(12, 0, 1, None, rate=0.4)
            rows.append(row)
        return self.with_copies(rows)

    def sensor_requests(self):
        times = {request_id: self.time() for request_id in self.ids(1500)}
        return [
            {
                "request_id": n,
                "received_at": time,
                "body": self.as_text(self.reading_body(time)),
            }
            for n, time in times.items()
        ]

    def telemetry_messages(self):
        rows = []
        for n in self.ids(1500):
            time = self.time()
            if self.rng.random() < 0.85:
                rows.append(
                    self.message(
                        n, time, "SoilReadingRegistered", self.reading_body(time)
                    )
                )
            else:
                payload = self.damaged(
                    make_forecast_payload(self.any_of(0, 59, 60, 140), self.zone_id())
                )
                row = self.message(n, time, "WeatherForecastUpdated", payload)
                rows.append(row | {"topic": "weather.forecasts.v1"})
        return rows

    def decision_messages(self):
        rows = []
        for n in self.ids(1200):
            decision = self.often("START_IRRIGATION", "SKIP_IRRIGATION", rate=0.35)
            payload = make_decision_payload(
                self.often(decision, "start_irrigation", "HOLD", ""),
                self.zone_id(),
                averageSoilMoisturePercent=self.moisture(),
                rainProbabilityPercent=self.any_of(0, 59, 60),
                modelVersion=self.often("v1", "v2"),
            )
            event_type = "IrrigationDecisionCalculated"
            rows.append(self.message(n, self.time(), event_type, self.damaged(payload)))
        return rows

    def forecast_documents(self):
        rows = []
        for fetch_id in self.ids(250):
            time, hours = self.time(), self.often(14, 0, 1, 2, 30, rate=0.4)
            start = time - timedelta(hours=self.often(0, 2))
            times = [
                f"{start + timedelta(hours=n):%Y-%m-%dT%H}:00" for n in range(hours)
            ]
            temperatures = [
                self.often(self.rng.randrange(300) / 10, 20, None) for _ in range(hours)
            ]
            rain_hours = self.often(hours, 1, 20, rate=0.2)
            rain_probs = [
                self.often(self.any_of(0, 20, 59, 60), None, -5)
                for _ in range(rain_hours)
            ]
            hourly = {
                "time": [
                    self.often(hour, None, 7, "soon", times[0], rate=0.05)
                    for hour in times
                ],
                "temperature_2m": [
                    self.often(value, "hot", "NaN", rate=0.004)
                    for value in temperatures
                ],
                "precipitation_probability": [
                    self.often(p, 1.5, "7", rate=0.004) for p in rain_probs
                ],
            }
            row = {
                "fetch_id": fetch_id,
                "zone_id": self.zone_id() or "unlisted",
                "fetched_at": time,
                "http_status": self.often(200, None, 500),
                "body": self.as_text(
                    self.damaged({"hourly": self.damaged(hourly)}, rate=0.03)
                ),
            }
            rows.append(row)
        return rows

    def irrigation_events(self):
        rows = []
        for n in range(400):
            start = self.time()
            zone_id = self.zone_id()
            chain = self.chain()
            long_duration = self.often(600, 200000, rate=0.1)
            finish = start + timedelta(
                seconds=self.any_of(0, -60, 0.5, 60, 300, 1800, long_duration)
            )
            cycle = {
                "zone_id": zone_id,
                "cycle_id": self.often(f"cycle-{n}", None, "reused", ""),
            }
            if zone_id in ZONES_WITH_READINGS[:3] or self.rng.random() < 0.3:
                reason = self.often("MAINTENANCE", "NO_WATER", None, rate=0.3)
                rows.append(
                    self.event(
                        "IrrigationRejected", start, chain, reason=reason, **cycle
                    )
                )
                if zone_id == ZONES_WITH_READINGS[0]:
                    continue
            for _ in range(self.often(1, 0, 2, rate=0.2)):
                times = {"started_at": self.often(start, None, finish)}
                rows.append(
                    self.event("IrrigationStarted", start, chain, **times, **cycle)
                )
            for _ in range(self.often(1, 0, 2, rate=0.2)):
                times = {
                    "finished_at": self.often(finish, None),
                    "duration_seconds": self.often(self.rng.randrange(9), None),
                }
                rows.append(
                    self.event("IrrigationFinished", finish, chain, **times, **cycle)
                )
        return self.with_copies(rows)

    def zone_events(self):
        rows = []
        for _ in range(250):
            time = self.often(self.time(), at(-1440))
            payload = {"zone_id": self.zone_id()}
            if self.rng.random() < 0.25:
                payload |= {
                    "name": self.often("Lot 7", None, "Lote nº 8", rate=0.4),
                    "hectares": self.any_of(1.5, 42.0, 42.0, 0.0, -1.0, NAN, None),
                    "crop_type": self.any_of("COFFEE", "coffee", "ALL", "", None),
                    "soil_type": self.often("loam", None),
                }
                rows.append(self.event("ZoneRegistered", time, **payload))
            else:
                typical_limits = self.any_of((25.0, 35.0), (25.0, 35.0), (35.0, 60.0))
                edge_cases = [
                    (0.0, 100.0),
                    (30.0, 30.0),
                    (-1.0, 50.0),
                    (20.0, NAN),
                    (None, 50.0),
                ]
                low, high = self.often(typical_limits, *edge_cases, rate=0.25)
                payload |= {"min_moisture": low, "max_moisture": high}
                rows.append(self.event("ZoneSlaLimitsUpdated", time, **payload))
        return self.with_copies(rows)

    def recording(self, num_records):
        step = "0"
        lines = [
            self.often(CSV_HEADER, CSV_HEADER.replace("zoneId", '"zoneId"'), rate=0.3)
        ]
        edge_case_sensor_ids = [
            "",
            '""',
            " padded ",
            '"a, ""b"""',
            '""""',
            "#note",
            "a\\b",
            '" "',
            "é",
        ]
        for _ in range(num_records):
            step = self.often(
                step, "0", "1", "01", '"1"', "", " 1", "_passoSimulado", rate=0.25
            )
            fields = [
                self.often("probe", *edge_case_sensor_ids, rate=0.4),
                self.often("north", ""),
                self.often("30.5", "-1", "+100", ".5", "5.", '"7"', "1e2", rate=0.3),
                self.often("20", "61"),
                step,
            ]
            lines.append(self.often(",".join(fields), "", rate=0.05))
        return lines

    def replay_lines(self):
        record = "a,b,1,2,3"
        files = [[""], [CSV_HEADER], ["", CSV_HEADER, ""], [CSV_HEADER.lower(), record]]
        files += [
            [record, CSV_HEADER],
            *[self.recording(size) for size in (400, 20, 20, 20, 1)],
        ]
        for malformed_line in MALFORMED_LINES:
            lines = self.recording(20)
            lines[self.rng.randrange(1, 15)], lines[-1] = malformed_line, self.any_of(
                *MALFORMED_LINES
            )
            files.append(lines)
        rows = [
            {"file_id": file_id, "line_no": 3 * n + 1, "line_text": line}
            for file_id, lines in enumerate(files)
            for n, line in enumerate(lines)
        ]
        return self.rng.sample(rows, len(rows))

    def irrigation_labels(self):
        return [
            {
                "label_id": label_id,
                "zone_id": self.zone_id() or "unlisted",
                "judged_at": self.time(),
                "needs_water": self.any_of(True, False, None),
            }
            for label_id in self.ids(100)
        ]

    def sensor_checks(self):
        rows = [
            make_sensor_check(
                check_id,
                self.time(),
                self.often(self.moisture(), None, NAN),
                self.sensor_id(),
            )
            for check_id in self.ids(250)
        ]
        return self.with_copies(rows)

    def zone_status_updates(self):
        rows = [
            status(
                status_id,
                self.time(),
                self.any_of(True, False, False, False, None),
                self.any_of(False, True, True, True, None),
                self.zone_id(),
            )
            for status_id in self.ids(250)
        ]
        return self.with_copies(rows)
