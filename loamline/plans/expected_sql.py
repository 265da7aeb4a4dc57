"""DuckDB reference queries that define the expected output of each batch job in tests."""

from loamline.sources.expected_sql import (
    CALIBRATED_READINGS_CTE,
    CONFIDENCE_SQL,
    CYCLES_CTE,
    DECISION_LOG_CTE,
    FETCHES_CTE,
    FORECASTS_CTE,
    IS_INTEGER_SQL,
    WINDOWS_WITH_LIMITS_CTE,
    LIMITS_CTE,
    LOCATED_ZONES_CTE,
    LOGGED_DECISIONS_CTE,
    IS_NUMBER_SQL,
    OUTLOOK_COLUMNS_SQL,
    WINDOWS_WITH_RAIN_CTE,
    REJECTION_REASON_SQL,
    REGISTRATIONS_CTE,
    REQUESTS_CTE,
    RFC3339_PATTERN_SQL,
    ROUTED_MESSAGES_CTE,
    STARTS_WITH_STATUS_CTE,
    TELEMETRY_CTE,
    VALID_READINGS_CTE,
    VISITS_CTE,
    WINDOWS_CTE,
    flags_as_of_sql,
    sliding_windows_cte,
    rain_as_of_sql,
    rule,
)

# Readings

REQUEST_QUARANTINE = f"""
WITH {REQUESTS_CTE}
SELECT request_id, received_at, reason, sensor_id, zone_id, body
FROM requests WHERE reason IS NOT NULL
"""

DEFAULTED_READINGS = f"""
WITH {REQUESTS_CTE},
accepted AS (
    SELECT *, (body ->> '$.soilMoisturePercent') IS NULL AS no_moisture,
           (body ->> '$.soilTemperatureCelsius') IS NULL AS no_temperature
    FROM (SELECT * REPLACE (if(reason IS NULL, body, NULL) AS body) FROM requests)
    WHERE reason IS NULL
)
SELECT sensor_id, zone_id, count(*) FILTER (no_moisture) AS missing_moisture,
       count(*) FILTER (no_temperature) AS missing_temperature,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM accepted WHERE no_moisture OR no_temperature GROUP BY ALL
"""

READING_VALIDATE = """
SELECT reading_id, sensor_id, zone_id,
       CASE WHEN measured_at IS NULL THEN 'INVALID_TIMESTAMP'
            WHEN sensor_id IS NULL OR sensor_id = '' THEN 'MISSING_SENSOR_ID'
            WHEN zone_id IS NULL OR zone_id = '' THEN 'MISSING_ZONE_ID'
            WHEN moisture IS NULL OR moisture NOT BETWEEN 0 AND 100 THEN 'MOISTURE_OUT_OF_RANGE'
            WHEN temperature IS NULL OR temperature NOT BETWEEN -10 AND 60
                THEN 'TEMPERATURE_IMPLAUSIBLE'
       END AS reject_reason
FROM soil_readings
"""

UNKNOWN_ZONE_READINGS = f"""
WITH {VALID_READINGS_CTE}
SELECT zone_id, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM valid WHERE zone_id NOT IN (SELECT zone_id FROM zones)
GROUP BY zone_id
"""

READING_ARCHIVE_LOAD = f"""
WITH {REQUESTS_CTE}
SELECT sensor_id, measured_at, measured_at::DATE AS measured_date, zone_id, moisture, temperature,
       request_id, received_at
FROM requests WHERE reason IS NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, measured_at ORDER BY received_at, request_id) = 1
"""

READING_LOG_LINES = f"""
WITH {VALID_READINGS_CTE}
SELECT reading_id,
       printf('[stub publish] sensor=%s zone=%s moisture=%.1f%% temp=%.1fC measuredAt=%s',
              sensor_id, zone_id, moisture, temperature,
              strftime(measured_at, '%Y-%m-%dT%H:%M:%SZ')) AS log_line
FROM valid
"""

# Topics

EVENT_DEMUX = f"""
WITH {ROUTED_MESSAGES_CTE}
SELECT * EXCLUDE (received_at) FROM routed
"""

EVENT_ARCHIVE_UNION = f"""
WITH {TELEMETRY_CTE}, {DECISION_LOG_CTE},
messages AS (
    SELECT topic, message_id, received_at, j FROM telemetry WHERE well_formed
    UNION ALL
    SELECT 'irrigation.decisions.v1', message_id, received_at, j FROM decision_log WHERE well_formed
)
SELECT topic, j ->> '$.eventId' AS event_id, j ->> '$.eventType' AS event_type,
       (j ->> '$.eventVersion')::INTEGER AS event_version,
       CASE WHEN regexp_full_match(j ->> '$.occurredAt', {RFC3339_PATTERN_SQL})
            THEN try_cast(j ->> '$.occurredAt' AS TIMESTAMPTZ) END AS occurred_at,
       j ->> '$.producer' AS producer, j ->> '$.correlationId' AS correlation_id,
       CASE json_type(j, '$.payload.zoneId') WHEN 'VARCHAR' THEN j ->> '$.payload.zoneId' END
           AS zone_id
FROM messages
QUALIFY row_number() OVER (PARTITION BY topic, event_id ORDER BY received_at, message_id) = 1
UNION
SELECT 'irrigation.events.v1', * EXCLUDE (payload), payload.zone_id FROM irrigation_events
UNION
SELECT 'zone.events.v1', * EXCLUDE (payload), payload.zone_id FROM zone_events
"""

PAYLOAD_FIELD_DRIFT = f"""
WITH {TELEMETRY_CTE}, {DECISION_LOG_CTE},
events AS (
    SELECT j ->> '$.eventType' AS event_type, (j ->> '$.eventVersion')::INTEGER AS event_version,
           j -> '$.payload' AS payload, received_at,
           count(*) OVER (PARTITION BY event_type, event_version) AS envelopes
    FROM (SELECT j, received_at FROM telemetry WHERE well_formed
          UNION ALL SELECT j, received_at FROM decision_log WHERE well_formed)
),
members AS (
    SELECT *, unnest(json_keys(payload)) AS field_name, unnest(json_type(payload, '$.*')) AS kind
    FROM events
)
SELECT event_type, event_version, field_name,
       CASE WHEN kind {IS_NUMBER_SQL} THEN 'number' WHEN kind = 'VARCHAR' THEN 'string'
            ELSE lower(kind) END AS json_type,
       count(*) AS messages, count(*) / any_value(envelopes) AS share,
       min(received_at) AS first_seen, max(received_at) AS last_seen
FROM members GROUP BY ALL
"""

REDELIVERY_PROFILE = f"""
WITH {TELEMETRY_CTE}, {DECISION_LOG_CTE},
events AS (
    SELECT topic, count(*) AS deliveries,
           epoch_us(max(received_at)) - epoch_us(min(received_at)) AS micros
    FROM (SELECT topic, j, received_at FROM telemetry WHERE well_formed UNION ALL
          SELECT 'irrigation.decisions.v1', j, received_at FROM decision_log WHERE well_formed)
    GROUP BY topic, j ->> '$.eventId'
)
SELECT topic, memory_seconds, count(*) AS events, count(*) FILTER (deliveries > 1) AS redelivered,
       count(*) FILTER (micros > memory_seconds::BIGINT * 1000000) AS missed
FROM events, (VALUES (60), (600), (3600), (21600), (86400)) memories(memory_seconds)
GROUP BY ALL
"""

# Replay files

_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_DECIMAL_PATTERN = "'[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?'"
_RECORDINGS = f"""split AS (
    SELECT file_id, line_no,
           row_number() OVER (PARTITION BY file_id ORDER BY line_no) = 1 AS is_first,
           regexp_full_match(line_text, '{",".join([_CSV_FIELD_PATTERN] * 5)}') AS well_formed,
           [CASE WHEN x LIKE '"%' THEN replace(x[2:-2], '""', '"') ELSE x END
            FOR x IN regexp_extract_all(',' || line_text, ',{_CSV_FIELD_PATTERN}', 1)] AS f
    FROM replay_lines WHERE line_text <> ''
),
checked AS (
    SELECT *, CASE
        WHEN is_first THEN CASE WHEN NOT well_formed OR f <> ['sensorId', 'zoneId',
            'soilMoisturePercent', 'soilTemperatureCelsius', '_passoSimulado'] THEN 'BAD_HEADER' END
        WHEN NOT well_formed THEN 'BAD_RECORD'
        WHEN NOT (regexp_full_match(f[3], {_DECIMAL_PATTERN}) AND regexp_full_match(f[4], {_DECIMAL_PATTERN}))
            THEN 'BAD_NUMBER' END AS fault
    FROM split
),
steps AS (
    SELECT *, f[5] IS DISTINCT FROM lag(f[5]) OVER (PARTITION BY file_id ORDER BY line_no) AS opens
    FROM checked
    WHERE NOT is_first AND file_id NOT IN (SELECT file_id FROM checked WHERE fault IS NOT NULL)
),
records AS (
    SELECT file_id, line_no, f[1] AS sensor_id, f[2] AS zone_id,
           try_cast(f[3] AS DOUBLE) AS moisture, try_cast(f[4] AS DOUBLE) AS temperature,
           f[5] AS step,
           count(*) FILTER (opens) OVER (PARTITION BY file_id ORDER BY line_no) - 1 AS tick_no
    FROM steps
)"""

REPLAY_CSV_LOAD = f"""
WITH {_RECORDINGS}
SELECT *, TIMESTAMPTZ '2025-01-01 00:00:00+00' + to_seconds(30 * tick_no) AS measured_at,
       sensor_id <> '' AND zone_id <> '' AND moisture BETWEEN 0 AND 100
           AND temperature BETWEEN -10 AND 60 AS accepted
FROM records
"""

REPLAY_TICK_RUNS = f"""
WITH {_RECORDINGS}
SELECT file_id, tick_no, step, min(line_no) AS first_line_no, count(*) AS readings,
       list(sensor_id ORDER BY line_no) AS sensor_ids
FROM records GROUP BY ALL
"""

REPLAY_FILE_SUMMARY = f"""
WITH {_RECORDINGS},
files AS (
    SELECT file_id,
           CASE WHEN count(c.line_no) = 0 THEN 'BAD_HEADER'
                ELSE coalesce(arg_min(fault, c.line_no), 'OK') END AS status,
           min(c.line_no) FILTER (fault IS NOT NULL) AS bad_line_no
    FROM (SELECT DISTINCT file_id FROM replay_lines) LEFT JOIN checked c USING (file_id)
    GROUP BY file_id
)
SELECT file_id, status, bad_line_no,
       CASE status WHEN 'OK' THEN count(DISTINCT tick_no) END AS ticks,
       CASE status WHEN 'OK' THEN count(*) FILTER (tick_no = 0) END AS first_tick_readings,
       CASE status WHEN 'OK' THEN count(DISTINCT tick_no) * 2.5 END::DOUBLE AS estimated_seconds
FROM files LEFT JOIN records USING (file_id)
GROUP BY file_id, status, bad_line_no
"""

# Forecasts

_FORECAST_ENTRIES = f"""{FETCHES_CTE},
entries AS (
    SELECT zone_id, fetch_id, fetched_at, i, temperatures[i] AS temperature,
           probabilities[i] AS rain_probability,
           try_cast(times[i] || ':00Z' AS TIMESTAMPTZ) AS forecast_hour
    FROM (SELECT *, generate_subscripts(times, 1) AS i FROM fetches WHERE usable)
    WHERE length(times[i]) = 16 AND regexp_full_match(times[i] || ':00Z', {RFC3339_PATTERN_SQL})
      AND forecast_hour IS NOT NULL
)"""

FORECAST_HORIZONS = f"""
WITH {FETCHES_CTE}
SELECT fetch_id, requested_hours, zone_id,
       CASE WHEN requested_hours BETWEEN 1 AND len(temperatures) THEN requested_hours
            ELSE len(temperatures) END::INTEGER AS window_hours,
       {OUTLOOK_COLUMNS_SQL}
FROM fetches, (VALUES (0), (2), (12), (24)) horizons(requested_hours)
WHERE usable
"""

FORECAST_HOURLY_MERGE = f"""
WITH {_FORECAST_ENTRIES}
SELECT zone_id, forecast_hour, temperature, rain_probability, fetch_id, fetched_at FROM entries
QUALIFY row_number() OVER (
    PARTITION BY zone_id, forecast_hour ORDER BY fetched_at DESC, fetch_id DESC, i DESC
) = 1
"""

FORECAST_FETCH_HEALTH = f"""
WITH {FETCHES_CTE}, {LOCATED_ZONES_CTE},
gaps AS (
    SELECT *, epoch_us(fetched_at)
        - lag(epoch_us(fetched_at)) OVER (PARTITION BY zone_id, usable ORDER BY fetched_at) AS gap
    FROM fetches
)
SELECT zone_id, count(fetch_id) AS fetches, count(fetch_id) FILTER (g.usable) AS usable,
       count(fetch_id) FILTER (http_status IS DISTINCT FROM 200) AS http_failures,
       count(fetch_id) FILTER (http_status = 200 AND NOT g.usable) AS bad_documents,
       max(fetched_at) FILTER (g.usable) AS last_usable_at,
       max(gap) FILTER (g.usable) // 1000000 AS longest_gap_seconds
FROM located LEFT JOIN gaps g USING (zone_id)
GROUP BY zone_id
"""

FORECAST_REVISION_BY_LEAD = f"""
WITH {_FORECAST_ENTRIES},
compared AS (
    SELECT rain_probability AS rain, first_value(rain_probability) OVER newest AS last_word,
           ((epoch_us(forecast_hour) - epoch_us(date_trunc('hour', fetched_at))) // 3600000000)
               ::INTEGER AS lead_hours
    FROM entries
    WHERE rain_probability IS NOT NULL AND forecast_hour >= date_trunc('hour', fetched_at)
    WINDOW newest AS (
        PARTITION BY zone_id, forecast_hour ORDER BY fetched_at DESC, fetch_id DESC, i DESC
    )
    QUALIFY row_number() OVER newest > 1
)
SELECT lead_hours, count(*) AS comparisons, avg(abs(rain - last_word)) AS mean_abs_change,
       max(abs(rain - last_word)) AS max_abs_change,
       count(*) FILTER ((rain >= 60) <> (last_word >= 60)) AS flips
FROM compared GROUP BY lead_hours
"""

# Windows and decisions

ZONE_WINDOW_AVG = f"""
WITH {WINDOWS_CTE}
SELECT zone_id, window_end - INTERVAL 300 SECOND AS window_start, window_end, readings, avg_moisture
FROM windows
"""

WINDOW_LATEST_FORECAST = f"""
WITH {WINDOWS_CTE}, {FORECASTS_CTE}
SELECT w.zone_id, window_end, update_id, coalesce(f.rain_probability, 0) AS rain_probability,
       forecast_temperature,
       (epoch_us(window_end) - epoch_us(f.received_at)) // 1000000 AS age_seconds,
       age_seconds > 3600 * window_hours::BIGINT AS outdated
FROM windows w LEFT JOIN forecasts f ON f.zone_id = w.zone_id AND f.received_at <= window_end
QUALIFY row_number() OVER (
    PARTITION BY w.zone_id, window_end ORDER BY f.received_at DESC, update_id DESC
) = 1
"""

KNOWN_ZONES_PER_TICK = f"""
WITH {WINDOWS_CTE},
earlier AS (SELECT zone_id, window_end + INTERVAL 1 MINUTE AS window_end FROM windows)
SELECT coalesce(w.window_end, e.window_end) AS tick, count(w.zone_id) AS known_zones,
       count(*) FILTER (e.zone_id IS NULL) AS appeared,
       count(*) FILTER (w.zone_id IS NULL) AS vanished
FROM windows w FULL JOIN earlier e ON w.zone_id = e.zone_id AND w.window_end = e.window_end
GROUP BY tick
"""

DECISION_BACKFILL = f"""
WITH {WINDOWS_WITH_RAIN_CTE}
SELECT zone_id, window_end - INTERVAL 300 SECOND AS window_start, window_end,
       window_end::DATE AS decision_date, avg_moisture, rain_probability,
       {rule("avg_moisture")} AS decision, {CONFIDENCE_SQL} AS confidence, 'v1' AS model_version
FROM rainy
"""

DECISION_THRESHOLD_SWEEP = f"""
WITH {WINDOWS_WITH_RAIN_CTE},
trials AS (
    SELECT moisture_threshold, rain_threshold, zone_id,
           round(avg_moisture, 6) < moisture_threshold AND rain_probability < rain_threshold
               AS would_start,
           round(avg_moisture, 6) < 35 AND rain_probability < 60 AS starts_today
    FROM (VALUES (25), (30), (35), (40), (45)) m(moisture_threshold)
    CROSS JOIN (VALUES (40), (50), (60), (70), (80)) r(rain_threshold)
    LEFT JOIN rainy ON true
)
SELECT moisture_threshold, rain_threshold, count(zone_id) AS windows,
       count(*) FILTER (would_start) AS starts,
       count(DISTINCT zone_id) FILTER (would_start) AS zones_started,
       count(*) FILTER (would_start <> starts_today) AS changed
FROM trials GROUP BY ALL
"""

WINDOW_SIZE_SWEEP = f"""
WITH {VALID_READINGS_CTE}, {FORECASTS_CTE},
sized AS (SELECT * FROM valid, (VALUES (60), (300), (900), (3600)) sizes(window_seconds)),
{sliding_windows_cte("held", "sized", seconds="window_seconds")},
windows AS (
    SELECT zone_id, window_seconds, window_end, avg(moisture) AS mean FROM held GROUP BY ALL
),
decided AS (
    SELECT w.*, {rule("mean", rain_as_of_sql("w.zone_id", "w.window_end"))} AS decision FROM windows w
)
SELECT d.zone_id, d.window_seconds, count(*) AS windows,
       count(*) FILTER (d.decision = 'START_IRRIGATION') AS starts,
       count(*) FILTER (d.decision <> p.decision) AS switches
FROM decided d LEFT JOIN decided p
  ON p.zone_id = d.zone_id AND p.window_seconds = d.window_seconds
 AND p.window_end = d.window_end - INTERVAL 1 MINUTE
GROUP BY ALL
"""

DECISION_CLOCK_DIFF = f"""
WITH {WINDOWS_CTE}, {FORECASTS_CTE}, {sliding_windows_cte("measured", "valid", time="measured_at")},
paired AS (
    SELECT zone_id, window_end, avg_moisture AS received_avg, measured_avg
    FROM windows FULL JOIN (
        SELECT zone_id, window_end, avg(moisture) AS measured_avg FROM measured GROUP BY ALL
    ) USING (zone_id, window_end)
),
rainy AS (SELECT p.*, {rain_as_of_sql("p.zone_id", "p.window_end")} AS rain_probability FROM paired p)
SELECT zone_id, window_end, received_avg, {rule("received_avg")} AS received_decision,
       measured_avg, {rule("measured_avg")} AS measured_decision
FROM rainy WHERE received_decision IS DISTINCT FROM measured_decision
"""

DECISION_SENSOR_WEIGHT_DIFF = f"""
WITH {WINDOWS_WITH_RAIN_CTE},
balanced AS (
    SELECT zone_id, window_end, count(*) AS sensors, avg(mean) AS balanced_avg
    FROM (SELECT zone_id, window_end, sensor_id, avg(moisture) AS mean FROM held GROUP BY ALL)
    GROUP BY ALL
)
SELECT zone_id, window_end, sensors, avg_moisture AS plain_avg, balanced_avg,
       {rule("avg_moisture")} AS plain_decision, {rule("balanced_avg")} AS balanced_decision
FROM rainy JOIN balanced USING (zone_id, window_end)
WHERE plain_decision <> balanced_decision
"""

RAIN_SKIP_OUTCOMES = f"""
WITH {WINDOWS_WITH_RAIN_CTE}
SELECT s.zone_id, count(*) AS rain_skips, count(l.zone_id) AS followed,
       count(*) FILTER (round(l.avg_moisture, 6) >= 35) AS recovered,
       count(*) FILTER (round(l.avg_moisture, 6) < round(s.avg_moisture, 6)) AS drier
FROM rainy s LEFT JOIN windows l
  ON l.zone_id = s.zone_id AND l.window_end = s.window_end + INTERVAL 2 HOUR
WHERE round(s.avg_moisture, 6) < 35 AND s.rain_probability >= 60
GROUP BY s.zone_id
"""

STALE_FORECAST_EXPOSURE = f"""
WITH {WINDOWS_CTE}, aged AS ({WINDOW_LATEST_FORECAST})
SELECT zone_id, count(*) AS windows, count(*) FILTER (update_id IS NULL) AS without_forecast,
       count(*) FILTER (aged.outdated) AS outdated,
       count(*) FILTER (aged.outdated AND rain_probability >= 60 AND round(avg_moisture, 6) < 35)
           AS outdated_skips,
       max(age_seconds) AS max_age_seconds
FROM aged JOIN windows USING (zone_id, window_end) GROUP BY zone_id
"""

# Decision log

START_TRANSITIONS = f"""
WITH {LOGGED_DECISIONS_CTE},
marked AS (
    SELECT *, decision IS DISTINCT FROM lag(decision) OVER arrival AS opens
    FROM logged WHERE decision IN ('START_IRRIGATION', 'SKIP_IRRIGATION')
    WINDOW arrival AS (PARTITION BY zone_id ORDER BY received_at, message_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY zone_id ORDER BY received_at, message_id)
        AS run_no
    FROM marked
)
SELECT zone_id, run_no, decision, min(received_at) AS first_at, max(received_at) AS last_at,
       count(*) AS decisions, min(correlation_id) FILTER (opens) AS correlation_id
FROM numbered GROUP BY ALL
"""

DECISION_RULE_AUDIT = f"""
WITH {LOGGED_DECISIONS_CTE},
branches AS (
    SELECT zone_id, j ->> '$.payload.modelVersion' AS model_version, decision AS logged_decision,
           CASE WHEN (j ->> '$.payload.averageSoilMoisturePercent')::DOUBLE >= 35 THEN 'MOIST'
                WHEN (j ->> '$.payload.rainProbabilityPercent')::BIGINT >= 60 THEN 'RAIN'
                ELSE 'DRY' END AS rule_branch
    FROM logged
    WHERE json_type(j, '$.payload.averageSoilMoisturePercent') {IS_NUMBER_SQL}
      AND json_type(j, '$.payload.rainProbabilityPercent') {IS_INTEGER_SQL}
      AND json_type(j, '$.payload.modelVersion') = 'VARCHAR'
)
SELECT model_version, logged_decision, rule_branch, count(*) AS decisions,
       count(DISTINCT zone_id) AS zones,
       logged_decision = if(rule_branch = 'DRY', 'START_IRRIGATION', 'SKIP_IRRIGATION') AS agrees
FROM branches GROUP BY model_version, logged_decision, rule_branch
"""

DECISION_SLA_CHECK = f"""
WITH {LOGGED_DECISIONS_CTE}, {LIMITS_CTE}
SELECT d.event_id, d.zone_id,
       (j ->> '$.payload.averageSoilMoisturePercent')::DOUBLE AS avg_moisture,
       min_moisture, max_moisture,
       CASE WHEN min_moisture IS NULL THEN 'NO_LIMITS' WHEN avg_moisture < min_moisture THEN 'BELOW'
            WHEN avg_moisture > max_moisture THEN 'ABOVE' ELSE 'WITHIN' END AS sla_position,
       {REJECTION_REASON_SQL} AS reason
FROM logged d JOIN zones z ON z.zone_id = d.zone_id
LEFT JOIN limits l ON l.zone_id = d.zone_id AND l.occurred_at <= d.received_at
WHERE decision = 'START_IRRIGATION'
  AND json_type(j, '$.payload.averageSoilMoisturePercent') {IS_NUMBER_SQL}
QUALIFY row_number() OVER (PARTITION BY d.event_id ORDER BY l.occurred_at DESC, l.event_id DESC) = 1
"""

CORRELATION_CHAIN = f"""
WITH {LOGGED_DECISIONS_CTE},
asked AS (
    SELECT correlation_id, min(zone_id) AS zone_id, min(received_at) AS decided_at
    FROM logged WHERE decision = 'START_IRRIGATION' GROUP BY ALL
),
answered AS (
    SELECT correlation_id, min(payload.zone_id) AS zone_id,
           min(occurred_at) FILTER (event_type = 'IrrigationStarted') AS started_at,
           min(occurred_at) FILTER (event_type = 'IrrigationRejected') AS rejected_at,
           min(occurred_at) FILTER (event_type = 'IrrigationFinished') AS finished_at
    FROM irrigation_events
    WHERE event_type IN ('IrrigationStarted', 'IrrigationRejected', 'IrrigationFinished')
    GROUP BY ALL
)
SELECT correlation_id, least(asked.zone_id, answered.zone_id) AS zone_id, decided_at, started_at,
       rejected_at, finished_at,
       CASE WHEN finished_at IS NOT NULL THEN 'FINISHED' WHEN started_at IS NOT NULL THEN 'STARTED'
            WHEN rejected_at IS NOT NULL THEN 'REJECTED' ELSE 'UNANSWERED' END AS stage,
       decided_at IS NULL OR (finished_at IS NOT NULL AND started_at IS NULL)
           OR (started_at IS NOT NULL AND rejected_at IS NOT NULL) AS broken
FROM asked FULL JOIN answered USING (correlation_id)
WHERE correlation_id <> ''
"""

IRRIGATION_LOCKOUT = f"""
WITH RECURSIVE {LOGGED_DECISIONS_CTE},
kept AS MATERIALIZED (
    SELECT zone_id, received_at, message_id, correlation_id FROM logged JOIN zones USING (zone_id)
    WHERE decision = 'START_IRRIGATION' AND has_sufficient_volume AND NOT is_under_maintenance
),
opened AS (
    SELECT zone_id, 1::BIGINT AS cycle_no, min(received_at) AS started_at FROM kept GROUP BY zone_id
    UNION ALL
    SELECT o.zone_id, cycle_no + 1, min(received_at)
    FROM opened o JOIN kept k
      ON k.zone_id = o.zone_id AND received_at >= started_at + INTERVAL 1800 SECOND
    GROUP BY o.zone_id, cycle_no
)
SELECT o.zone_id, cycle_no, started_at, started_at + INTERVAL 1800 SECOND AS finished_at,
       arg_min(correlation_id, (received_at, message_id)) AS correlation_id,
       count(*) - 1 AS suppressed
FROM opened o JOIN kept k ON k.zone_id = o.zone_id
 AND received_at >= started_at AND received_at < started_at + INTERVAL 1800 SECOND
GROUP BY o.zone_id, cycle_no, started_at
"""

# Irrigation cycles

_COMPLETED_CYCLES = f"""{CYCLES_CTE},
completed AS (SELECT * FROM cycles WHERE finished_at > started_at)"""

IRRIGATION_RUNTIME_DAILY = f"""
WITH {_COMPLETED_CYCLES}, {REGISTRATIONS_CTE},
pieces AS (
    SELECT zone_id, midnight::DATE AS run_date, greatest(started_at, midnight) AS since,
           least(finished_at, midnight + INTERVAL 1 DAY) AS until
    FROM (SELECT *, unnest(range(date_trunc('day', started_at), finished_at, INTERVAL 1 DAY))
              AS midnight
          FROM completed)
),
stretches AS (
    SELECT zone_id, run_date, instant,
           epoch_us(lead(instant) OVER (PARTITION BY zone_id, run_date ORDER BY instant))
               - epoch_us(instant) AS micros
    FROM (SELECT DISTINCT zone_id, run_date, unnest([since, until]) AS instant FROM pieces)
),
runtimes AS (
    SELECT zone_id, run_date, sum(micros)::DOUBLE / 1000000 AS runtime_seconds FROM stretches s
    WHERE EXISTS (SELECT 1 FROM pieces p WHERE p.zone_id = s.zone_id AND p.run_date = s.run_date
                  AND since <= instant AND instant < until)
    GROUP BY ALL
)
SELECT zone_id, run_date, cycles, runtime_seconds,
       runtime_seconds / 3600 * hectares AS hectare_hours
FROM (SELECT zone_id, run_date, count(*) AS cycles FROM pieces GROUP BY ALL)
JOIN runtimes USING (zone_id, run_date)
LEFT JOIN (SELECT * FROM registrations WHERE is_latest) USING (zone_id)
"""

CONCURRENT_IRRIGATION_PEAK = f"""
WITH {_COMPLETED_CYCLES},
pieces AS (
    SELECT zone_id, hour_start, greatest(started_at, hour_start) AS since, finished_at
    FROM (SELECT *, unnest(range(date_trunc('hour', started_at), finished_at, INTERVAL 1 HOUR))
              AS hour_start
          FROM completed)
),
loads AS (
    SELECT i.hour_start, i.since, count(DISTINCT zone_id) AS zones
    FROM (SELECT DISTINCT hour_start, since FROM pieces) i
    JOIN pieces p ON p.hour_start = i.hour_start AND p.since <= i.since AND i.since < finished_at
    GROUP BY ALL
)
SELECT hour_start, zones AS peak_zones, since AS peak_at,
       (SELECT count(DISTINCT zone_id) FROM pieces p WHERE p.hour_start = l.hour_start)
           AS zones_irrigated
FROM loads l
QUALIFY row_number() OVER (PARTITION BY hour_start ORDER BY zones DESC, since) = 1
"""

REDUNDANT_STARTS = f"""
WITH {CYCLES_CTE}
SELECT c.zone_id, c.cycle_id, c.started_at, count(*) AS running_cycles,
       arg_min(e.cycle_id, (e.started_at, e.cycle_id)) AS oldest_cycle_id
FROM cycles c JOIN cycles e ON e.zone_id = c.zone_id
 AND (e.started_at < c.started_at OR (e.started_at = c.started_at AND e.cycle_id < c.cycle_id))
 AND c.started_at < coalesce(e.finished_at, e.started_at + INTERVAL 1800 SECOND)
GROUP BY ALL
"""

REJECTION_STREAKS = """
WITH answers AS (
    SELECT DISTINCT payload.zone_id, occurred_at, event_id,
           CASE event_type WHEN 'IrrigationRejected' THEN payload.reason END AS reason
    FROM irrigation_events
    WHERE payload.zone_id IS NOT NULL AND (event_type = 'IrrigationStarted'
        OR (event_type = 'IrrigationRejected' AND payload.reason IS NOT NULL))
),
marked AS (
    SELECT *, reason IS DISTINCT FROM lag(reason) OVER in_order AS opens,
           min(occurred_at) FILTER (reason IS NULL) OVER (
               in_order ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING
           ) AS resumed_at
    FROM answers WINDOW in_order AS (PARTITION BY zone_id ORDER BY occurred_at, event_id)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY zone_id ORDER BY occurred_at, event_id)
        AS streak_no
    FROM marked WHERE reason IS NOT NULL
)
SELECT zone_id, streak_no, reason, min(occurred_at) AS first_at, max(occurred_at) AS last_at,
       count(*) AS rejections, resumed_at
FROM numbered GROUP BY ALL
"""

CYCLE_DURATION_AUDIT = f"""
WITH {CYCLES_CTE},
reported AS (
    SELECT zone_id, cycle_id, started_at,
           (epoch_us(finished_at) - epoch_us(started_at)) // 1000000 AS elapsed_seconds,
           payload.duration_seconds AS reported_seconds
    FROM cycles JOIN irrigation_events
      ON event_type = 'IrrigationFinished' AND payload.zone_id = zone_id
     AND payload.cycle_id = cycle_id AND payload.finished_at = finished_at
    WHERE finished_at >= started_at
    QUALIFY row_number() OVER (PARTITION BY zone_id, cycle_id ORDER BY event_id) = 1
)
SELECT *, reported_seconds - elapsed_seconds AS excess_seconds
FROM reported WHERE abs(excess_seconds) > 60
"""

NEEDLESS_IRRIGATION = f"""
WITH {CYCLES_CTE}, {VALID_READINGS_CTE}, {FORECASTS_CTE},
known AS (
    SELECT zone_id, cycle_id, started_at,
           (SELECT avg(moisture) FROM valid v WHERE v.zone_id = c.zone_id
            AND v.received_at BETWEEN started_at - INTERVAL 300 SECOND AND started_at)
               AS avg_moisture,
           {rain_as_of_sql("c.zone_id", "c.started_at")} AS rain_probability
    FROM cycles c WHERE started_at IS NOT NULL
)
SELECT *, CASE WHEN avg_moisture IS NULL THEN 'NO_DATA'
               WHEN round(avg_moisture, 6) >= 35 THEN 'ALREADY_MOIST'
               WHEN rain_probability >= 60 THEN 'RAIN_EXPECTED' ELSE 'NEEDED' END AS verdict
FROM known
"""

IRRIGATION_EFFECT = f"""
WITH {_COMPLETED_CYCLES}, {VALID_READINGS_CTE},
paired AS (
    SELECT c.zone_id, cycle_id, moisture,
           measured_at BETWEEN started_at - INTERVAL 300 SECOND AND started_at AS is_before,
           measured_at BETWEEN finished_at AND finished_at + INTERVAL 300 SECOND AS is_after
    FROM completed c LEFT JOIN valid USING (zone_id)
)
SELECT zone_id, cycle_id, count(*) FILTER (is_before) AS readings_before,
       avg(moisture) FILTER (is_before) AS moisture_before,
       count(*) FILTER (is_after) AS readings_after,
       avg(moisture) FILTER (is_after) AS moisture_after,
       round(moisture_after, 6) > round(moisture_before, 6) AS raised
FROM paired GROUP BY zone_id, cycle_id
"""

ZONE_DRYING_RATE = f"""
WITH {CYCLES_CTE}, {VALID_READINGS_CTE},
hours AS (
    SELECT zone_id, date_trunc('hour', measured_at) AS hour_start, count(*) AS readings,
           regr_slope(
               moisture, (epoch_us(measured_at) - epoch_us(date_trunc('hour', measured_at))) / 3.6e9
           ) AS slope
    FROM valid GROUP BY ALL HAVING count(DISTINCT measured_at) >= 20
)
SELECT zone_id, count(*) AS quiet_hours, sum(readings)::BIGINT AS readings,
       round(median(slope), 9) AS median_slope
FROM hours h
WHERE NOT EXISTS (
    SELECT 1 FROM cycles c WHERE c.zone_id = h.zone_id AND started_at IS NOT NULL
    AND greatest(started_at, hour_start) < least(
        coalesce(finished_at, started_at + INTERVAL 1800 SECOND), hour_start + INTERVAL 1 HOUR)
)
GROUP BY zone_id
"""

# Zones and SLA limits

ZONE_INVARIANT_VIOLATIONS = """
SELECT DISTINCT event_id, event_type, occurred_at, payload.zone_id,
       CASE WHEN coalesce(payload.zone_id, '') = '' THEN 'MISSING_ZONE_ID'
            WHEN event_type = 'ZoneRegistered' THEN
                CASE WHEN payload.hectares IS NULL OR isnan(payload.hectares)
                       OR payload.hectares <= 0 THEN 'HECTARES_NOT_POSITIVE' END
            WHEN (payload.min_moisture BETWEEN 0 AND 100 AND payload.max_moisture BETWEEN 0 AND 100)
                IS NOT TRUE THEN 'LIMIT_OUT_OF_RANGE'
            WHEN payload.min_moisture >= payload.max_moisture THEN 'MIN_NOT_BELOW_MAX'
       END AS violation
FROM zone_events
WHERE event_type IN ('ZoneRegistered', 'ZoneSlaLimitsUpdated') AND violation IS NOT NULL
"""

SLA_LIMIT_HISTORY = f"""
WITH {LIMITS_CTE},
counted AS (
    SELECT * FROM limits WHERE zone_id <> ''
    QUALIFY row_number() OVER (PARTITION BY zone_id, occurred_at ORDER BY event_id DESC) = 1
),
changes AS (
    SELECT * FROM counted WINDOW in_order AS (PARTITION BY zone_id ORDER BY occurred_at)
    QUALIFY min_moisture IS DISTINCT FROM lag(min_moisture) OVER in_order
         OR max_moisture IS DISTINCT FROM lag(max_moisture) OVER in_order
)
SELECT zone_id, row_number() OVER in_order AS version_no, min_moisture, max_moisture,
       occurred_at AS valid_from, lead(occurred_at) OVER in_order AS valid_to
FROM changes WINDOW in_order AS (PARTITION BY zone_id ORDER BY occurred_at)
"""

ZONE_DASHBOARD_SNAPSHOT = f"""
WITH {VALID_READINGS_CTE}, {FORECASTS_CTE}, {LIMITS_CTE}, {REGISTRATIONS_CTE},
recent AS (
    SELECT zone_id, max(received_at) AS last_reading_at, avg(moisture) AS avg_moisture
    FROM (SELECT * FROM valid
          QUALIFY received_at >= max(received_at) OVER (PARTITION BY zone_id) - INTERVAL 300 SECOND)
    GROUP BY zone_id
),
agreed AS (
    SELECT * FROM limits
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY occurred_at DESC, event_id DESC) = 1
)
SELECT zone_id, latitude, longitude,
       has_sufficient_volume AND NOT is_under_maintenance AS can_irrigate, name, crop_type,
       last_reading_at, avg_moisture,
       {rain_as_of_sql("z.zone_id", "'infinity'::TIMESTAMPTZ")} AS rain_probability,
       min_moisture, max_moisture,
       CASE WHEN avg_moisture IS NULL THEN 'NO_DATA' WHEN min_moisture IS NULL THEN 'NO_LIMITS'
            WHEN round(avg_moisture, 6) < min_moisture THEN 'BELOW'
            WHEN round(avg_moisture, 6) > max_moisture THEN 'ABOVE' ELSE 'WITHIN' END
           AS sla_position
FROM zones z LEFT JOIN recent USING (zone_id) LEFT JOIN agreed USING (zone_id)
LEFT JOIN (SELECT * FROM registrations WHERE is_latest) USING (zone_id)
"""

SLA_COMPLIANCE_ROLLUP = f"""
WITH {WINDOWS_WITH_LIMITS_CTE}, {REGISTRATIONS_CTE},
minutes AS (
    SELECT window_end::DATE AS report_date, coalesce(crop_type, 'UNKNOWN') AS crop_type, zone_id,
           side
    FROM judged LEFT JOIN (SELECT * FROM registrations WHERE is_latest) USING (zone_id)
),
levels AS (
    SELECT report_date, 'ZONE' AS level, crop_type, zone_id, side FROM minutes
    UNION ALL SELECT report_date, 'CROP', crop_type, 'ALL', side FROM minutes
    UNION ALL SELECT report_date, 'FARM', 'ALL', 'ALL', side FROM minutes
)
SELECT report_date, level, crop_type, zone_id, count(*) AS minutes,
       count(*) FILTER (side = 'LOW') AS minutes_low,
       count(*) FILTER (side = 'HIGH') AS minutes_high,
       count(*) FILTER (side IS NULL) / count(*) AS compliance
FROM levels GROUP BY ALL
"""

BREACH_RESPONSE_TIME = f"""
WITH {WINDOWS_WITH_LIMITS_CTE},
marked AS (
    SELECT *, lag(window_end) OVER (PARTITION BY zone_id ORDER BY window_end)
        IS DISTINCT FROM window_end - INTERVAL 1 MINUTE AS opens
    FROM judged WHERE side = 'LOW'
),
episodes AS (
    SELECT zone_id, min(window_end) AS breached_since, max(window_end) AS breached_until,
           min(avg_moisture) AS lowest_moisture
    FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY zone_id ORDER BY window_end) AS n
          FROM marked)
    GROUP BY zone_id, n
)
SELECT *, (epoch_us(responded_at) - epoch_us(breached_since)) // 1000000 AS response_seconds
FROM (
    SELECT *, (SELECT min(payload.started_at) FROM irrigation_events
               WHERE event_type = 'IrrigationStarted' AND payload.zone_id = e.zone_id
                 AND payload.started_at BETWEEN breached_since AND breached_until) AS responded_at
    FROM episodes e
)
"""

# Sensors


def _build_sensor_runs_cte(column: str) -> str:
    return f"""{VALID_READINGS_CTE},
firsts AS (
    SELECT * FROM valid
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, measured_at ORDER BY received_at, reading_id
    ) = 1
),
marked AS (
    SELECT *, {column} IS DISTINCT FROM lag({column}) OVER in_order AS opens
    FROM firsts WINDOW in_order AS (PARTITION BY sensor_id ORDER BY measured_at)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY sensor_id ORDER BY measured_at) AS run_no
    FROM marked
)"""


SENSOR_DAILY_HEALTH = f"""
WITH {VALID_READINGS_CTE},
sent AS (
    SELECT sensor_id, received_at::DATE AS report_date, count(*) AS received
    FROM soil_readings WHERE sensor_id <> '' GROUP BY ALL
),
good AS (
    SELECT *, received_at::DATE AS report_date,
           epoch_us(received_at) - lag(epoch_us(received_at)) OVER (
               PARTITION BY sensor_id, report_date ORDER BY received_at
           ) AS gap
    FROM valid
)
SELECT sensor_id, report_date, received, received - count(reading_id) AS rejected,
       count(DISTINCT measured_at) AS measurements,
       count(reading_id) - count(DISTINCT measured_at) AS resends,
       count(DISTINCT epoch_us(received_at) // 30000000) / 2880 AS coverage,
       max(gap) // 1000000 AS longest_gap_seconds
FROM sent LEFT JOIN good USING (sensor_id, report_date)
GROUP BY sensor_id, report_date, received
"""

STUCK_SENSOR_RUNS = f"""
WITH {_build_sensor_runs_cte("moisture")}
SELECT sensor_id, min(measured_at) AS first_measured_at, max(measured_at) AS last_measured_at,
       arg_min(zone_id, measured_at) AS zone_id, min(moisture) AS moisture, count(*) AS readings
FROM numbered GROUP BY sensor_id, run_no HAVING count(*) >= 10
"""

SENSOR_ZONE_HISTORY = f"""
WITH {_build_sensor_runs_cte("zone_id")}
SELECT sensor_id, run_no AS stay_no, zone_id, min(measured_at) AS valid_from,
       lead(min(measured_at)) OVER (PARTITION BY sensor_id ORDER BY run_no) AS valid_to,
       count(*) AS readings
FROM numbered GROUP BY sensor_id, run_no, zone_id
"""

SENSOR_PEER_OUTLIERS = f"""
WITH {VALID_READINGS_CTE},
means AS (
    SELECT zone_id, date_trunc('hour', received_at) AS hour_start, sensor_id,
           avg(moisture) AS sensor_avg
    FROM valid GROUP BY ALL
)
SELECT *, median(sensor_avg) OVER peers AS zone_median, count(*) OVER peers AS sensors,
       if(sensor_avg < zone_median, 'LOW', 'HIGH') AS side
FROM means WINDOW peers AS (PARTITION BY zone_id, hour_start)
QUALIFY sensors >= 3 AND round(abs(sensor_avg - zone_median), 6) > 10
"""

READING_DISORDER_PROFILE = f"""
WITH {VALID_READINGS_CTE},
lags AS (
    SELECT zone_id, max(epoch_us(measured_at)) OVER (
        PARTITION BY zone_id ORDER BY epoch_us(received_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) - epoch_us(measured_at) AS micros
    FROM valid WHERE measured_at <= received_at
)
SELECT zone_id, wait_seconds, count(*) AS readings,
       count(*) FILTER (micros > wait_seconds::BIGINT * 1000000) AS too_late,
       too_late / readings AS late_share
FROM lags, (VALUES (0), (30), (60), (300), (600), (3600)) waits(wait_seconds)
GROUP BY zone_id, wait_seconds
"""

SENSOR_CLOCK_FAULTS = f"""
WITH {VALID_READINGS_CTE},
dated AS (
    SELECT *, (epoch_us(measured_at) - epoch_us(received_at)) / 1e6 AS error,
           error NOT BETWEEN -86400 AND 60 AS is_fault
    FROM valid
)
SELECT sensor_id, count(*) AS readings, count(*) FILTER (is_fault AND error > 0) AS ahead,
       count(*) FILTER (is_fault AND error < 0) AS behind,
       max(abs(error)) FILTER (is_fault) AS worst_error_seconds,
       max(received_at) FILTER (is_fault) AS last_fault_at
FROM dated GROUP BY sensor_id HAVING bool_or(is_fault)
"""

# Moisture trends and maps

_HOURLY_MOISTURE = f"""{VALID_READINGS_CTE},
hourly AS (
    SELECT zone_id, date_trunc('hour', received_at) AS hour_start, avg(moisture) AS moisture,
           count(*) AS readings
    FROM valid GROUP BY ALL
)"""

_NEIGHBOURS = f"""{LOCATED_ZONES_CTE},
neighbours AS MATERIALIZED (
    SELECT a.zone_id, b.zone_id AS other FROM located a, located b
    WHERE 2 * 6371000 * asin(least(1, sqrt(
        pow(sin(radians(b.latitude - a.latitude) / 2), 2)
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
            * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) <= 1500
)"""

ZONE_TREND_INCREMENTAL = f"""
WITH {VALID_READINGS_CTE}
SELECT zone_id, date_trunc('hour', measured_at) AS hour_start, count(*) AS readings,
       min(moisture) AS min_moisture, avg(moisture) AS avg_moisture, max(moisture) AS max_moisture,
       avg(temperature) AS avg_temperature
FROM valid GROUP BY ALL
"""

ZONE_TREND_GAP_FILL = f"""
WITH {VALID_READINGS_CTE},
observed AS (
    SELECT zone_id, epoch_us(received_at) // 300000000 AS n, avg(moisture) AS mean
    FROM valid GROUP BY ALL
),
grid AS (
    SELECT zone_id, unnest(generate_series(min(n), max(n))) AS n FROM observed GROUP BY zone_id
)
SELECT g.zone_id, to_timestamp(g.n * 300) AS bucket_start,
       CASE WHEN a.n = b.n THEN a.mean
            WHEN b.n - a.n <= 12 THEN a.mean + (b.mean - a.mean) * (g.n - a.n) / (b.n - a.n) END
           AS moisture,
       CASE WHEN a.n = b.n THEN 'OBSERVED' WHEN b.n - a.n <= 12 THEN 'INTERPOLATED'
            ELSE 'MISSING' END AS origin
FROM grid g
ASOF JOIN observed a ON a.zone_id = g.zone_id AND a.n <= g.n
ASOF JOIN observed b ON b.zone_id = g.zone_id AND b.n >= g.n
"""

DRIEST_ZONES_HOURLY = f"""
WITH {_HOURLY_MOISTURE}
SELECT hour_start,
       row_number() OVER (PARTITION BY hour_start ORDER BY round(moisture, 6), zone_id)::INTEGER
           AS dry_rank,
       zone_id, moisture AS avg_moisture, readings,
       has_sufficient_volume AND NOT is_under_maintenance AS can_irrigate
FROM hourly JOIN zones USING (zone_id)
QUALIFY dry_rank <= 10
"""

MOISTURE_MAP_TILES = f"""
WITH {_HOURLY_MOISTURE}, {LOCATED_ZONES_CTE}
SELECT hour_start, tiles_per_degree, floor(latitude * tiles_per_degree)::INTEGER AS tile_y,
       floor(longitude * tiles_per_degree)::INTEGER AS tile_x, count(*) AS zones,
       avg(moisture) AS avg_moisture, min(moisture) AS min_moisture,
       count(*) FILTER (round(moisture, 6) < 35) AS dry_zones
FROM hourly JOIN located USING (zone_id), (VALUES (4), (16), (64)) levels(tiles_per_degree)
GROUP BY ALL
"""

DRY_PATCHES = f"""
WITH RECURSIVE {VALID_READINGS_CTE}, {_NEIGHBOURS},
dry AS MATERIALIZED (
    SELECT received_at::DATE AS report_date, zone_id, avg(moisture) AS avg_moisture
    FROM valid JOIN located USING (zone_id) GROUP BY ALL HAVING round(avg(moisture), 6) < 35
),
reach AS (
    SELECT report_date, zone_id, zone_id AS member FROM dry
    UNION
    SELECT r.report_date, r.zone_id, n.other
    FROM reach r JOIN neighbours n ON n.zone_id = r.member
    JOIN dry d ON d.report_date = r.report_date AND d.zone_id = n.other
)
SELECT report_date, zone_id, avg_moisture, min(member) AS patch_id, count(*) AS patch_zones
FROM dry JOIN reach USING (report_date, zone_id) GROUP BY ALL
"""

MOISTURE_NEIGHBOUR_FILL = f"""
WITH RECURSIVE {_HOURLY_MOISTURE}, {_NEIGHBOURS},
filled(hour_start, zone_id, moisture, fill_round) USING KEY (hour_start, zone_id) AS (
    SELECT hour_start, zone_id, moisture, 0 FROM hourly JOIN located USING (zone_id)
    UNION ALL
    SELECT v.hour_start, n.other, avg(v.moisture), max(v.fill_round) + 1
    FROM recurring.filled v JOIN neighbours n USING (zone_id)
    WHERE NOT EXISTS (
        SELECT 1 FROM recurring.filled k WHERE k.hour_start = v.hour_start AND k.zone_id = n.other
    ) AND EXISTS (SELECT 1 FROM filled)
    GROUP BY v.hour_start, n.other
)
SELECT * FROM filled
"""

# Zone status

ZONE_STATE_AT_DECISION = f"""
WITH {STARTS_WITH_STATUS_CTE}
SELECT event_id, correlation_id, zone_id, decided_at,
       CASE WHEN status_at IS NOT NULL THEN is_under_maintenance END AS is_under_maintenance,
       CASE WHEN status_at IS NOT NULL THEN has_sufficient_volume END AS has_sufficient_volume,
       status_at,
       CASE WHEN status_at IS NULL THEN 'UNKNOWN_ZONE' ELSE coalesce({REJECTION_REASON_SQL}, 'APPROVED') END
           AS outcome
FROM starts
"""

BLOCKED_IRRIGATION_AUDIT = f"""
WITH {_COMPLETED_CYCLES},
cuts AS (
    SELECT *, started_at AS since FROM completed
    UNION
    SELECT c.*, s.received_at FROM completed c JOIN zone_status_updates s
      ON s.zone_id = c.zone_id AND s.received_at > started_at AND s.received_at < finished_at
),
spans AS (
    SELECT *, {flags_as_of_sql("since")},
           epoch_us(lead(since, 1, finished_at) OVER in_cycle) - epoch_us(since) AS micros
    FROM cuts t WINDOW in_cycle AS (PARTITION BY zone_id, cycle_id ORDER BY since)
)
SELECT zone_id, cycle_id, started_at, finished_at, min(since) AS first_blocked_at,
       sum(micros * is_under_maintenance::INTEGER) / 1e6 AS maintenance_seconds,
       sum(micros * (NOT has_sufficient_volume)::INTEGER) / 1e6 AS no_volume_seconds,
       sum(micros) / 1e6 AS blocked_seconds
FROM spans WHERE is_under_maintenance OR NOT has_sufficient_volume
GROUP BY ALL
"""

# History store

ZONE_HISTORY_STORE_FIXED = f"""
WITH {WINDOWS_WITH_RAIN_CTE},
segments AS (
    SELECT zone_id, received_at::DATE AS segment_date, count(reading_id) AS readings,
           count(update_id) AS forecasts, min(received_at) AS first_received_at,
           max(received_at) AS last_received_at
    FROM (FROM valid UNION ALL BY NAME FROM forecasts) GROUP BY ALL
)
SELECT s.*, count(window_end) AS decisions,
       count(*) FILTER ({rule("avg_moisture")} = 'START_IRRIGATION') AS starts
FROM segments s LEFT JOIN rainy w ON w.zone_id = s.zone_id AND window_end::DATE = segment_date
GROUP BY ALL
"""

READING_RETENTION_JOB = f"""
WITH {VALID_READINGS_CTE},
cutoff AS (SELECT date_trunc('hour', max(received_at) - INTERVAL 24 HOUR) AS at FROM soil_readings)
SELECT zone_id, sensor_id, date_trunc('hour', received_at) AS hour_start,
       CASE WHEN received_at < (FROM cutoff) THEN 'SUMMARY' ELSE 'RAW' END AS tier,
       count(*) AS readings, min(moisture) AS min_moisture, avg(moisture) AS avg_moisture,
       max(moisture) AS max_moisture, avg(temperature) AS avg_temperature
FROM valid GROUP BY ALL
"""

# Calibration

SENSOR_CHECK_ERRORS = f"WITH {VALID_READINGS_CTE}, {VISITS_CTE} SELECT * FROM visits"

SENSOR_CALIBRATION_HISTORY = (
    f"WITH {VALID_READINGS_CTE}, {CALIBRATED_READINGS_CTE} SELECT * FROM versions"
)

CALIBRATION_BACKTEST = f"""
WITH {VALID_READINGS_CTE}, {CALIBRATED_READINGS_CTE}
SELECT visited_at::DATE AS visit_date, count(*) AS visits, avg(abs(error)) AS raw_error,
       avg(abs(error - moisture_offset)) AS calibrated_error
FROM visits ASOF JOIN versions v ON visits.sensor_id = v.sensor_id AND visited_at >= valid_from
WHERE error IS NOT NULL AND v.visits >= 2 GROUP BY ALL
"""

CALIBRATED_DECISION_DIFF = f"""
WITH {VALID_READINGS_CTE}, {CALIBRATED_READINGS_CTE}, {FORECASTS_CTE}, {sliding_windows_cte("held", "calibrated")},
paired AS (
    SELECT zone_id, window_end, avg(moisture) AS raw_avg, avg(calibrated_moisture) AS calibrated_avg
    FROM held GROUP BY ALL
),
rainy AS (SELECT p.*, {rain_as_of_sql("p.zone_id", "p.window_end")} AS rain_probability FROM paired p)
SELECT zone_id, window_end, raw_avg, calibrated_avg, {rule("raw_avg")} AS raw_decision,
       {rule("calibrated_avg")} AS calibrated_decision
FROM rainy WHERE raw_decision <> calibrated_decision
"""
