"""DuckDB reference queries for each streaming job's expected output after all input is processed.

Queries whose names end in ``_FIXED`` omit generated ids, wall-clock times and model-learned values.
"""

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
    sliding_windows_cte,
    rain_as_of_sql,
    rule,
)

# Control loop

_OUTLOOKS_CTE = f"""{FETCHES_CTE}, {LOCATED_ZONES_CTE},
outlooks AS (
    SELECT fetch_id, zone_id, fetched_at AS received_at,
           least(12, len(temperatures))::INTEGER AS window_hours, {OUTLOOK_COLUMNS_SQL}
    FROM fetches JOIN located USING (zone_id) WHERE usable
)"""

READING_INGEST_FIXED = f"""
WITH {REQUESTS_CTE}
SELECT request_id, 'telemetry.readings.v1' AS topic, sensor_id AS message_key,
       'SoilReadingRegistered' AS event_type, 1 AS event_version, 'telemetry-ingestion' AS producer,
       sensor_id, zone_id, moisture, temperature,
       strftime(measured_at, '%Y-%m-%dT%H:%M:%SZ') AS measured_at
FROM requests WHERE reason IS NULL
"""

FORECAST_PUBLISH_FIXED = f"""
WITH {_OUTLOOKS_CTE}
SELECT fetch_id, 'weather.forecasts.v1' AS topic, zone_id AS message_key,
       'WeatherForecastUpdated' AS event_type, 1 AS event_version,
       'telemetry-ingestion' AS producer, zone_id, rain_probability, forecast_temperature,
       window_hours, 'open-meteo' AS source_name
FROM outlooks
"""

DECISION_STREAM_FIXED = f"""
WITH {ROUTED_MESSAGES_CTE},
readings AS (SELECT * FROM routed WHERE route = 'READING'),
forecasts AS (SELECT * FROM routed WHERE route = 'FORECAST'),
{sliding_windows_cte("held", "readings")},
windows AS (SELECT zone_id, window_end, avg(moisture) AS avg_moisture FROM held GROUP BY ALL),
rainy AS (
    SELECT w.*, {rain_as_of_sql("w.zone_id", "w.window_end", tie="message_id")} AS rain_probability
    FROM windows w
)
SELECT zone_id, window_end - INTERVAL 300 SECOND AS window_start, window_end, avg_moisture,
       rain_probability, {rule("avg_moisture")} AS decision, {CONFIDENCE_SQL} AS confidence,
       'v1' AS model_version
FROM rainy
"""

IRRIGATION_COMMAND_FIXED = f"""
WITH {DECISION_LOG_CTE}
SELECT message_id, 'irrigation.events.v1' AS topic, 'farm-management' AS producer,
       if({REJECTION_REASON_SQL} IS NULL, 'IrrigationStarted', 'IrrigationRejected') AS event_type, zone_id,
       coalesce(j ->> '$.correlationId', '') AS correlation_id, {REJECTION_REASON_SQL} AS reason
FROM decision_log JOIN zones ON zone_id = (j ->> '$.payload.zoneId')
WHERE (j ->> '$.payload.decision') = 'START_IRRIGATION'
  AND list_bool_and([coalesce(t, 'NULL') IN ('NULL', 'VARCHAR') FOR t IN json_type(j, [
      '$.eventId', '$.eventType', '$.occurredAt', '$.producer', '$.correlationId',
      '$.payload.zoneId', '$.payload.windowStart', '$.payload.windowEnd', '$.payload.modelVersion'
  ])])
  AND coalesce(json_type(j, '$.eventVersion'), 'BIGINT') {IS_INTEGER_SQL}
  AND coalesce(json_type(j, '$.payload.rainProbabilityPercent'), 'BIGINT') {IS_INTEGER_SQL}
  AND coalesce(json_type(j, '$.payload.averageSoilMoisturePercent'), 'DOUBLE') {IS_NUMBER_SQL}
  AND coalesce(json_type(j, '$.payload.confidenceScore'), 'DOUBLE') {IS_NUMBER_SQL}
"""

SENSOR_TO_IRRIGATION_JOB = f"""
WITH {REQUESTS_CTE}, {_OUTLOOKS_CTE},
accepted AS (SELECT * FROM requests WHERE reason IS NULL),
{sliding_windows_cte("held", "accepted")},
windows AS (SELECT zone_id, window_end, avg(moisture) AS avg_moisture FROM held GROUP BY ALL),
rainy AS (
    SELECT w.*, {rain_as_of_sql("w.zone_id", "w.window_end", "outlooks", "fetch_id")} AS rain_probability
    FROM windows w
)
SELECT r.*, {rule("avg_moisture")} AS decision, {CONFIDENCE_SQL} AS confidence,
       CASE WHEN decision = 'SKIP_IRRIGATION' THEN 'NONE' WHEN z.zone_id IS NULL THEN 'UNKNOWN_ZONE'
            ELSE coalesce({REJECTION_REASON_SQL}, 'STARTED') END AS outcome
FROM rainy r LEFT JOIN zones z ON z.zone_id = r.zone_id
"""

IRRIGATION_CONTROL_STREAM = f"""
WITH RECURSIVE {STARTS_WITH_STATUS_CTE},
judged AS MATERIALIZED (
    SELECT *, CASE WHEN status_at IS NULL THEN 'UNKNOWN_ZONE' ELSE {REJECTION_REASON_SQL} END AS refusal
    FROM starts
),
opened AS (
    SELECT zone_id, 1::BIGINT AS cycle_no, min(decided_at) AS started_at
    FROM judged WHERE refusal IS NULL GROUP BY zone_id
    UNION ALL
    SELECT o.zone_id, cycle_no + 1, min(decided_at)
    FROM opened o JOIN judged j ON j.zone_id = o.zone_id AND refusal IS NULL
     AND decided_at >= started_at + INTERVAL 1800 SECOND
    GROUP BY o.zone_id, cycle_no
)
SELECT event_id, correlation_id, j.zone_id, decided_at,
       coalesce(refusal, if(
           row_number() OVER (PARTITION BY j.zone_id, cycle_no ORDER BY decided_at, message_id) = 1,
           'STARTED', 'SUPPRESSED'
       )) AS outcome,
       cycle_no, started_at + INTERVAL 1800 SECOND AS cycle_end
FROM judged j LEFT JOIN opened o ON o.zone_id = j.zone_id AND refusal IS NULL
 AND decided_at >= started_at AND decided_at < started_at + INTERVAL 1800 SECOND
"""

# Topic ingestion and reporting

TELEMETRY_TABLES_STREAM = f"""
WITH {ROUTED_MESSAGES_CTE}
SELECT if(r.route = 'READING', 'soil_readings', 'forecast_updates') AS table_name,
       message_id AS row_id, r.received_at, zone_id, sensor_id, moisture,
       CASE r.route WHEN 'READING' THEN temperature END AS temperature,
       CASE WHEN r.route = 'READING' AND regexp_full_match(j ->> '$.payload.measuredAt', {RFC3339_PATTERN_SQL})
            THEN try_cast(j ->> '$.payload.measuredAt' AS TIMESTAMPTZ) END AS measured_at,
       rain_probability,
       CASE r.route WHEN 'FORECAST' THEN temperature END AS forecast_temperature,
       CASE r.route WHEN 'FORECAST' THEN j ->> '$.payload.forecastWindowHours' END::INTEGER
           AS window_hours,
       CASE r.route WHEN 'FORECAST' THEN j ->> '$.payload.source' END AS source_name
FROM routed r JOIN routes USING (message_id) WHERE r.route IN ('READING', 'FORECAST')
"""

LOOP_TO_REPORTS_JOB = f"""
WITH {REQUESTS_CTE}, {_OUTLOOKS_CTE},
heard AS (
    SELECT zone_id, count(*) AS readings, max(measured_at) AS last_measured_at
    FROM requests WHERE reason IS NULL GROUP BY zone_id
),
decided AS (
    SELECT zone_id, count(*) AS windows, min(avg_moisture) AS lowest_moisture,
           count(*) FILTER (outcome = 'STARTED') AS started,
           count(*) FILTER (outcome = 'ZONE_UNDER_MAINTENANCE') AS maintenance,
           count(*) FILTER (outcome = 'RESERVOIR_INSUFFICIENT_VOLUME') AS volume
    FROM ({SENSOR_TO_IRRIGATION_JOB}) GROUP BY zone_id
),
weather AS (
    SELECT zone_id, count(*) AS forecasts,
           arg_max(rain_probability, (received_at, fetch_id)) AS rain_probability
    FROM outlooks GROUP BY zone_id
)
SELECT zone_id, coalesce(readings, 0) AS readings, last_measured_at,
       coalesce(windows, 0) AS windows, lowest_moisture, coalesce(forecasts, 0) AS forecasts,
       rain_probability, coalesce(started, 0) AS started,
       coalesce(maintenance, 0) AS rejected_maintenance, coalesce(volume, 0) AS rejected_volume,
       coalesce(started, 0) AS cycles,
       CASE WHEN zone_id IN (SELECT zone_id FROM zones)
            THEN if(started > 0, 'IRRIGATING', 'IDLE') END AS state
FROM heard LEFT JOIN decided USING (zone_id) FULL JOIN weather USING (zone_id)
"""

# Live tables

ZONE_REGISTRY_UPSERT = f"""
WITH {REGISTRATIONS_CTE}, {LIMITS_CTE},
agreed AS (
    SELECT * FROM limits
    QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY occurred_at DESC, event_id DESC) = 1
)
SELECT r.zone_id, name, hectares, crop_type, soil_type, min_moisture, max_moisture,
       (SELECT min(occurred_at) FROM registrations f WHERE f.zone_id = r.zone_id) AS registered_at,
       greatest(r.occurred_at, a.occurred_at) AS updated_at
FROM registrations r LEFT JOIN agreed a ON a.zone_id = r.zone_id
WHERE is_latest AND r.zone_id <> ''
"""

LATEST_FORECAST_STREAM = f"""
WITH {FORECASTS_CTE}
SELECT zone_id, update_id, rain_probability, forecast_temperature, window_hours, source_name,
       received_at
FROM forecasts
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY received_at DESC, update_id DESC) = 1
"""

ZONE_STATE_STREAM = """
WITH changes AS (
    SELECT payload.zone_id, payload.cycle_id, event_id, event_type,
           CASE event_type WHEN 'IrrigationStarted' THEN payload.started_at
                           WHEN 'IrrigationFinished' THEN payload.finished_at END AS state_since
    FROM irrigation_events WHERE state_since IS NOT NULL
)
SELECT zone_id, if(event_type = 'IrrigationStarted', 'IRRIGATING', 'IDLE') AS state, state_since,
       cycle_id
FROM zones LEFT JOIN changes USING (zone_id)
QUALIFY row_number() OVER (
    PARTITION BY zone_id
    ORDER BY state_since DESC, event_type = 'IrrigationFinished' DESC, event_id DESC
) = 1
"""

CYCLE_LEDGER_MERGE = f"""
WITH {CYCLES_CTE},
firsts AS (
    SELECT payload.zone_id, payload.cycle_id, event_type, correlation_id, payload.duration_seconds,
           if(event_type = 'IrrigationStarted', payload.started_at, payload.finished_at) AS instant
    FROM irrigation_events WHERE instant IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY payload.zone_id, payload.cycle_id, event_type ORDER BY instant, event_id
    ) = 1
)
SELECT zone_id, cycle_id, coalesce(s.correlation_id, f.correlation_id) AS correlation_id,
       started_at, finished_at,
       CASE WHEN finished_at IS NULL THEN 'RUNNING' WHEN started_at IS NULL THEN 'ORPHAN_FINISH'
            WHEN finished_at < started_at THEN 'INVALID' ELSE 'FINISHED' END AS status,
       CASE WHEN finished_at >= started_at
            THEN (epoch_us(finished_at) - epoch_us(started_at)) // 1000000 END AS duration_seconds,
       f.duration_seconds AS reported_seconds
FROM cycles
LEFT JOIN (SELECT * FROM firsts WHERE event_type = 'IrrigationStarted') s USING (zone_id, cycle_id)
LEFT JOIN (SELECT * FROM firsts WHERE event_type = 'IrrigationFinished') f USING (zone_id, cycle_id)
WHERE started_at IS NOT NULL OR finished_at IS NOT NULL
"""

DECISION_OUTCOME_STREAM = f"""
WITH {LOGGED_DECISIONS_CTE}
SELECT d.event_id, zone_id, d.correlation_id, received_at AS decided_at,
       CASE event_type WHEN 'IrrigationStarted' THEN 'STARTED'
                       WHEN 'IrrigationRejected' THEN 'REJECTED' ELSE 'TIMED_OUT' END AS outcome,
       occurred_at AS answered_at,
       CASE event_type WHEN 'IrrigationRejected' THEN payload.reason END AS reason
FROM logged d LEFT JOIN irrigation_events a
  ON a.correlation_id = d.correlation_id
 AND event_type IN ('IrrigationStarted', 'IrrigationRejected')
 AND occurred_at BETWEEN received_at - INTERVAL 60 SECOND AND received_at + INTERVAL 300 SECOND
WHERE decision = 'START_IRRIGATION'
QUALIFY row_number() OVER (PARTITION BY d.event_id ORDER BY occurred_at, a.event_id) = 1
"""

# Monitoring

SLA_ALERT_STREAM = f"""
WITH {WINDOWS_WITH_LIMITS_CTE}
SELECT zone_id, window_end AS breached_since, 'SOIL_MOISTURE' AS metric, side,
       avg_moisture AS observed_value,
       if(side = 'LOW', min_moisture, max_moisture) AS threshold_value
FROM judged w
WHERE side IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM judged p
    WHERE p.zone_id = w.zone_id AND p.side = w.side
      AND p.window_end = w.window_end - INTERVAL 1 MINUTE
)
"""

TUMBLING_WINDOW_STREAM = f"""
WITH {VALID_READINGS_CTE}
SELECT zone_id, time_bucket(INTERVAL 5 MINUTE, measured_at) AS window_start,
       time_bucket(INTERVAL 5 MINUTE, measured_at) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS readings, count(DISTINCT sensor_id) AS sensors, avg(moisture) AS avg_moisture,
       avg(temperature) AS avg_temperature
FROM valid
WHERE epoch_us(received_at) - epoch_us(measured_at) BETWEEN -60000000 AND 600000000
GROUP BY ALL
"""

SENSOR_SILENCE_STREAM = f"""
WITH {VALID_READINGS_CTE},
paired AS (
    SELECT sensor_id, received_at AS silent_since, zone_id,
           lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at, reading_id)
               AS resumed_at
    FROM valid
)
SELECT *, (epoch_us(resumed_at) - epoch_us(silent_since)) // 1000000 AS silent_seconds
FROM paired
WHERE coalesce(resumed_at, (SELECT max(received_at) FROM valid))
    > silent_since + INTERVAL 300 SECOND
"""

INGEST_METRICS_STREAM = f"""
WITH {REQUESTS_CTE},
timed AS (
    SELECT *, if(reason IS NULL, epoch_us(received_at) - epoch_us(measured_at), NULL) / 1e6
        AS latency
    FROM requests
)
SELECT date_trunc('minute', received_at) AS minute_start, coalesce(reason, 'ACCEPTED') AS outcome,
       count(*) AS requests, avg(latency) AS avg_latency_seconds,
       max(latency) AS max_latency_seconds
FROM timed GROUP BY ALL
"""

# Delivery

EVENT_DEDUP_STREAM = f"""
WITH {TELEMETRY_CTE}
SELECT j ->> '$.eventId' AS event_id, message_id, received_at, topic,
       j ->> '$.eventType' AS event_type, message_value
FROM telemetry WHERE well_formed
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, message_id) = 1
"""

ZONE_REKEY_FIXED = f"""
WITH {TELEMETRY_CTE}
SELECT message_id, j ->> '$.payload.zoneId' AS message_key, message_value,
       row_number() OVER (
           PARTITION BY j ->> '$.payload.zoneId' ORDER BY received_at, message_id
       ) - 1 AS key_position
FROM telemetry
WHERE well_formed AND (j ->> '$.eventType') = 'SoilReadingRegistered'
  AND json_type(j, '$.payload.zoneId') = 'VARCHAR' AND (j ->> '$.payload.zoneId') <> ''
"""

REGISTERED_ZONE_FILTER_STREAM = f"""
WITH {VALID_READINGS_CTE}, {REGISTRATIONS_CTE}
SELECT zone_id, registered_at, count(*) FILTER (registered_at <= received_at) AS admitted,
       count(*) FILTER (registered_at IS NULL OR registered_at > received_at) AS held_back
FROM valid
LEFT JOIN (SELECT zone_id, min(occurred_at) AS registered_at FROM registrations GROUP BY ALL)
    USING (zone_id)
GROUP BY ALL
"""

# Time-ordered stream merges

ZONE_TIMELINE_STREAM = f"""
WITH {TELEMETRY_CTE}, {DECISION_LOG_CTE},
messages AS (
    SELECT 'telemetry_messages' AS source_table, 2 AS rank, message_id, j, received_at
    FROM telemetry
    UNION ALL SELECT 'decision_messages', 3, message_id, j, received_at FROM decision_log
),
entries AS (
    SELECT DISTINCT 'zone_status_updates' AS source_table, 1 AS rank, status_id AS row_id, zone_id,
           received_at
    FROM zone_status_updates
    UNION ALL
    SELECT source_table, rank, message_id, j ->> '$.payload.zoneId', received_at FROM messages
    WHERE json_type(j, '$.payload.zoneId') = 'VARCHAR'
)
SELECT source_table, row_id, zone_id, received_at,
       row_number() OVER (PARTITION BY zone_id ORDER BY received_at, rank, row_id) AS entry_no
FROM entries WHERE zone_id <> ''
"""

DECISION_REVISION_STREAM = f"""
WITH {VALID_READINGS_CTE}, {FORECASTS_CTE}, {sliding_windows_cte("held", "valid", "measured_at")},
known AS MATERIALIZED (
    SELECT zone_id, window_end, moisture, greatest(
        window_end, date_trunc('minute', received_at + INTERVAL 59999999 MICROSECOND)
    ) AS known_at
    FROM held
),
revisions AS (
    SELECT zone_id, window_end, revised_at, count(*) AS readings, avg(moisture) AS avg_moisture
    FROM (SELECT DISTINCT zone_id, window_end, known_at AS revised_at FROM known)
    JOIN known USING (zone_id, window_end) WHERE known_at <= revised_at GROUP BY ALL
),
rainy AS (SELECT w.*, {rain_as_of_sql("w.zone_id", "w.window_end")} AS rain_probability FROM revisions w)
SELECT zone_id, window_end, (row_number() OVER in_order)::INTEGER AS revision_no, revised_at,
       readings, avg_moisture, rain_probability, {rule("avg_moisture")} AS decision,
       lag({rule("avg_moisture")}) OVER in_order AS previous_decision,
       lead(revised_at) OVER in_order IS NOT NULL AS retracted
FROM rainy WINDOW in_order AS (PARTITION BY zone_id, window_end ORDER BY revised_at)
"""

CYCLE_WATCHDOG_STREAM = f"""
WITH chains AS (
    SELECT event_id, zone_id, correlation_id, decided_at, answered_at AS started_at,
           answered_at + INTERVAL 3600 SECOND AS due_at
    FROM ({DECISION_OUTCOME_STREAM}) WHERE outcome = 'STARTED'
),
finishes AS (
    SELECT DISTINCT event_id AS finish_id, correlation_id, occurred_at FROM irrigation_events
    WHERE event_type = 'IrrigationFinished'
),
followed AS (
    SELECT chains.*,
           min(occurred_at) FILTER (occurred_at BETWEEN started_at AND due_at) AS finished_at,
           count(*) FILTER (occurred_at > due_at) AS late_finishes
    FROM chains LEFT JOIN finishes USING (correlation_id) GROUP BY ALL
)
SELECT * EXCLUDE (late_finishes),
       CASE WHEN finished_at IS NOT NULL THEN 'FINISHED'
            WHEN due_at < (SELECT max(occurred_at) FROM irrigation_events) THEN 'OVERDUE'
            ELSE 'RUNNING' END AS status,
       late_finishes
FROM followed
"""

# Job operations

DECISION_MODEL_SWAP_FIXED = f"""
WITH {WINDOWS_WITH_RAIN_CTE},
swap AS (SELECT quantile_disc(judged_at, 0.5) AS swap_at FROM irrigation_labels),
examples AS (
    SELECT 1 FROM irrigation_labels l JOIN windows w ON w.zone_id = l.zone_id
     AND window_end = judged_at
    WHERE needs_water IS NOT NULL AND judged_at <= (FROM swap)
)
SELECT zone_id, window_end, avg_moisture, rain_probability, {rule("avg_moisture")} AS rule_decision,
       if(window_end > (FROM swap) AND EXISTS (FROM examples), 'v2', 'v1') AS model_version
FROM rainy
"""

DECISION_JOB_HANDOVER = f"""
WITH {ROUTED_MESSAGES_CTE},
cut AS (
    SELECT date_trunc('minute', quantile_disc(received_at, 0.5)) AS handover_at
    FROM telemetry_messages
),
carried AS (
    SELECT zone_id, handover_at, count(moisture) FILTER (is_open) AS carried_readings,
           avg(moisture) FILTER (is_open) AS carried_moisture,
           arg_max(rain_probability, (received_at, message_id))
               FILTER (route = 'FORECAST' AND received_at < handover_at) AS carried_rain
    FROM (
        SELECT *, received_at >= handover_at - INTERVAL 300 SECOND AND received_at < handover_at
            AS is_open
        FROM routed, cut WHERE zone_id IS NOT NULL
    )
    GROUP BY ALL
)
SELECT carried.*, count(*) FILTER (window_end < handover_at) AS old_decisions,
       count(*) FILTER (window_end >= handover_at) AS new_decisions,
       count(*) FILTER (window_end >= handover_at AND decision = 'START_IRRIGATION') AS new_starts,
       avg(avg_moisture) FILTER (window_end >= handover_at) AS new_moisture
FROM carried LEFT JOIN ({DECISION_STREAM_FIXED}) USING (zone_id) GROUP BY ALL
"""

INGEST_PROGRESS_FIXED = f"""
WITH {REQUESTS_CTE},
blocks AS (
    SELECT time_bucket(INTERVAL 6 HOUR, received_at) AS block_start, count(*) AS requests,
           count(*) FILTER (reason IS NULL) AS published, count(reason) AS quarantined,
           max(received_at) AS newest_received_at
    FROM requests GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY block_start) - 1 AS batch_no, *,
       (max(epoch_us(newest_received_at)) OVER () - epoch_us(newest_received_at)) // 1000000
           AS lag_seconds,
       (sum(requests) OVER (ORDER BY block_start DESC) - requests)::BIGINT AS backlog
FROM blocks
"""

CALIBRATED_READING_STREAM = (
    f"WITH {VALID_READINGS_CTE}, {CALIBRATED_READINGS_CTE} SELECT * FROM calibrated"
)
