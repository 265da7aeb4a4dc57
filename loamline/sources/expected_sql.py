"""Common table expressions for the DuckDB reference queries that tests compare job output against.

The queries define each job's expected output as simply as possible, using range joins and
correlated subqueries that would not scale. They require each table to be registered as a view of
the same name, and the session time zone to be UTC. They are not used by the jobs themselves.
"""

IS_NUMBER_SQL = "IN ('BIGINT', 'UBIGINT', 'DOUBLE')"
IS_INTEGER_SQL = "IN ('BIGINT', 'UBIGINT')"
RFC3339_PATTERN_SQL = (
    r"'\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)'"
)

VALID_READINGS_CTE = """valid AS (
    SELECT * FROM soil_readings
    WHERE measured_at IS NOT NULL AND sensor_id <> '' AND zone_id <> ''
      AND moisture BETWEEN 0 AND 100 AND temperature BETWEEN -10 AND 60
)"""

FORECASTS_CTE = """forecasts AS (
    SELECT * FROM forecast_updates
    WHERE zone_id IS NOT NULL AND rain_probability IS NOT NULL
      AND forecast_temperature IS NOT NULL AND window_hours IS NOT NULL AND source_name IS NOT NULL
)"""

LIMITS_CTE = """limits AS (
    SELECT payload.zone_id, occurred_at, event_id, payload.min_moisture, payload.max_moisture
    FROM zone_events
    WHERE event_type = 'ZoneSlaLimitsUpdated' AND 0 <= payload.min_moisture
      AND payload.min_moisture < payload.max_moisture AND payload.max_moisture <= 100
)"""

REGISTRATIONS_CTE = """registrations AS (
    SELECT payload.zone_id, occurred_at, event_id, payload.name, payload.hectares,
           payload.crop_type, payload.soil_type,
           row_number() OVER (
               PARTITION BY payload.zone_id ORDER BY occurred_at DESC, event_id DESC
           ) = 1 AS is_latest
    FROM zone_events
    WHERE event_type = 'ZoneRegistered' AND payload.hectares > 0 AND NOT isnan(payload.hectares)
)"""

CYCLES_CTE = """cycles AS (
    SELECT payload.zone_id, payload.cycle_id,
           min(payload.started_at) FILTER (event_type = 'IrrigationStarted') AS started_at,
           min(payload.finished_at) FILTER (event_type = 'IrrigationFinished') AS finished_at
    FROM irrigation_events
    WHERE payload.zone_id IS NOT NULL AND payload.cycle_id IS NOT NULL
    GROUP BY ALL
)"""

LOCATED_ZONES_CTE = """located AS (
    SELECT * FROM zones WHERE NOT isnan(latitude) AND NOT isnan(longitude)
)"""


def sliding_windows_cte(
    name: str, source: str, time: str = "received_at", seconds: str = "300"
) -> str:
    """Build a CTE that repeats each ``source`` row for every minute whose trailing window contains it."""
    return f"""{name} AS (
    SELECT * FROM (
        SELECT *, unnest(generate_series(
            date_trunc('minute', {time}), {time} + to_seconds({seconds}), INTERVAL 1 MINUTE
        )) AS window_end
        FROM {source}
    )
    WHERE window_end >= {time}
)"""


def rain_as_of_sql(
    zone: str, time: str, source: str = "forecasts", tie: str = "update_id"
) -> str:
    """Return SQL for a zone's latest received rain probability as of ``time``, defaulting to 0."""
    return f"""coalesce((
        SELECT arg_max(f.rain_probability, (f.received_at, f.{tie})) FROM {source} f
        WHERE f.zone_id = {zone} AND f.received_at <= {time}
    ), 0)"""


def rule(avg_moisture: str, rain_probability: str = "rain_probability") -> str:
    """Return SQL for the threshold rule's irrigation decision, null if ``avg_moisture`` is null."""
    return f"""CASE WHEN round({avg_moisture}, 6) < 35 AND {rain_probability} < 60 THEN 'START_IRRIGATION'
        WHEN {avg_moisture} IS NOT NULL THEN 'SKIP_IRRIGATION' END"""


CONFIDENCE_SQL = """CASE WHEN round(avg_moisture, 6) >= 35 THEN 0.9
    WHEN rain_probability >= 60 THEN 0.7 ELSE 0.8 END::DOUBLE"""

REJECTION_REASON_SQL = """CASE WHEN is_under_maintenance THEN 'ZONE_UNDER_MAINTENANCE'
    WHEN NOT has_sufficient_volume THEN 'RESERVOIR_INSUFFICIENT_VOLUME' END"""

WINDOWS_CTE = f"""{VALID_READINGS_CTE}, {sliding_windows_cte("held", "valid")},
windows AS (
    SELECT zone_id, window_end, count(*) AS readings, avg(moisture) AS avg_moisture
    FROM held GROUP BY ALL
)"""

WINDOWS_WITH_RAIN_CTE = f"""{WINDOWS_CTE}, {FORECASTS_CTE},
rainy AS (SELECT w.*, {rain_as_of_sql("w.zone_id", "w.window_end")} AS rain_probability FROM windows w)"""

WINDOWS_WITH_LIMITS_CTE = f"""{WINDOWS_CTE}, {LIMITS_CTE},
judged AS (
    SELECT w.*, l.min_moisture, l.max_moisture,
           CASE WHEN round(avg_moisture, 6) < l.min_moisture THEN 'LOW'
                WHEN round(avg_moisture, 6) > l.max_moisture THEN 'HIGH' END AS side
    FROM windows w JOIN limits l ON l.zone_id = w.zone_id AND l.occurred_at <= w.window_end
    QUALIFY row_number() OVER (
        PARTITION BY w.zone_id, w.window_end ORDER BY l.occurred_at DESC, l.event_id DESC
    ) = 1
)"""

REQUESTS_CTE = f"""request_json AS (
    SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM sensor_requests
),
request_values AS (
    SELECT request_id, received_at, body,
           coalesce(json_type(j) = 'OBJECT', false)
               AND coalesce(json_type(j, '$.sensorId'), 'NULL') IN ('NULL', 'VARCHAR')
               AND coalesce(json_type(j, '$.zoneId'), 'NULL') IN ('NULL', 'VARCHAR')
               AND coalesce(json_type(j, '$.measuredAt'), 'NULL') IN ('NULL', 'VARCHAR')
               AND coalesce(nullif(json_type(j, '$.soilMoisturePercent'), 'NULL'), 'DOUBLE')
                   {IS_NUMBER_SQL}
               AND coalesce(nullif(json_type(j, '$.soilTemperatureCelsius'), 'NULL'), 'DOUBLE')
                   {IS_NUMBER_SQL} AS readable,
           CASE WHEN readable THEN coalesce(j ->> '$.sensorId', '') END AS sensor_id,
           CASE WHEN readable THEN coalesce(j ->> '$.zoneId', '') END AS zone_id,
           coalesce(try_cast(j ->> '$.soilMoisturePercent' AS DOUBLE), 0) AS moisture,
           coalesce(try_cast(j ->> '$.soilTemperatureCelsius' AS DOUBLE), 0) AS temperature,
           CASE WHEN regexp_full_match(j ->> '$.measuredAt', {RFC3339_PATTERN_SQL})
                THEN try_cast(regexp_replace(j ->> '$.measuredAt', '[.][0-9]+', '') AS TIMESTAMPTZ)
           END AS measured_at
    FROM request_json
),
requests AS (
    SELECT *, CASE WHEN NOT readable THEN 'MALFORMED_JSON'
                   WHEN measured_at IS NULL THEN 'INVALID_TIMESTAMP'
                   WHEN sensor_id = '' THEN 'MISSING_SENSOR_ID'
                   WHEN zone_id = '' THEN 'MISSING_ZONE_ID'
                   WHEN moisture NOT BETWEEN 0 AND 100 THEN 'MOISTURE_OUT_OF_RANGE'
                   WHEN temperature NOT BETWEEN -10 AND 60 THEN 'TEMPERATURE_IMPLAUSIBLE'
              END AS reason
    FROM request_values
)"""


def envelopes_cte(name: str, table: str) -> str:
    """Build a CTE that adds the parsed JSON ``j`` and a ``well_formed`` flag to each message."""
    return f"""{name} AS (
    SELECT *, coalesce(
        json_type(j, '$.eventId') = 'VARCHAR' AND json_type(j, '$.eventType') = 'VARCHAR'
        AND json_type(j, '$.occurredAt') = 'VARCHAR' AND json_type(j, '$.producer') = 'VARCHAR'
        AND json_type(j, '$.correlationId') = 'VARCHAR' AND json_type(j, '$.payload') = 'OBJECT'
        AND json_type(j, '$.eventVersion') {IS_INTEGER_SQL}, false) AS well_formed
    FROM (
        SELECT *, CASE WHEN json_valid(message_value) THEN message_value::JSON END AS j FROM {table}
    )
)"""


TELEMETRY_CTE = envelopes_cte("telemetry", "telemetry_messages")
DECISION_LOG_CTE = envelopes_cte("decision_log", "decision_messages")

ROUTED_MESSAGES_CTE = f"""{TELEMETRY_CTE},
routes AS (
    SELECT *, CASE
        WHEN NOT well_formed THEN 'BAD_ENVELOPE'
        WHEN (j ->> '$.eventType') = 'SoilReadingRegistered' THEN CASE
            WHEN json_type(j, '$.payload.sensorId') = 'VARCHAR'
             AND json_type(j, '$.payload.zoneId') = 'VARCHAR'
             AND json_type(j, '$.payload.measuredAt') = 'VARCHAR'
             AND json_type(j, '$.payload.soilMoisturePercent') {IS_NUMBER_SQL}
             AND json_type(j, '$.payload.soilTemperatureCelsius') {IS_NUMBER_SQL}
            THEN 'READING' ELSE 'BAD_PAYLOAD' END
        WHEN (j ->> '$.eventType') = 'WeatherForecastUpdated' THEN CASE
            WHEN json_type(j, '$.payload.zoneId') = 'VARCHAR'
             AND json_type(j, '$.payload.source') = 'VARCHAR'
             AND json_type(j, '$.payload.rainProbabilityPercent') {IS_INTEGER_SQL}
             AND json_type(j, '$.payload.forecastWindowHours') {IS_INTEGER_SQL}
             AND json_type(j, '$.payload.forecastTemperatureCelsius') {IS_NUMBER_SQL}
            THEN 'FORECAST' ELSE 'BAD_PAYLOAD' END
        ELSE 'UNKNOWN_TYPE' END AS route
    FROM telemetry
),
routed AS (
    SELECT message_id, received_at, route,
           CASE WHEN route IN ('READING', 'FORECAST') THEN j ->> '$.payload.zoneId' END AS zone_id,
           CASE route WHEN 'READING' THEN j ->> '$.payload.sensorId' END AS sensor_id,
           CASE route WHEN 'READING' THEN j ->> '$.payload.soilMoisturePercent' END::DOUBLE
               AS moisture,
           CASE route WHEN 'READING' THEN j ->> '$.payload.soilTemperatureCelsius'
                      WHEN 'FORECAST' THEN j ->> '$.payload.forecastTemperatureCelsius' END::DOUBLE
               AS temperature,
           CASE route WHEN 'FORECAST' THEN j ->> '$.payload.rainProbabilityPercent' END::INTEGER
               AS rain_probability
    FROM routes
)"""

LOGGED_DECISIONS_CTE = f"""{DECISION_LOG_CTE},
logged AS (
    SELECT message_id, received_at, j, j ->> '$.eventId' AS event_id,
           j ->> '$.correlationId' AS correlation_id, j ->> '$.payload.zoneId' AS zone_id,
           j ->> '$.payload.decision' AS decision
    FROM decision_log
    WHERE json_type(j, '$.eventId') = 'VARCHAR' AND json_type(j, '$.correlationId') = 'VARCHAR'
      AND json_type(j, '$.payload.zoneId') = 'VARCHAR'
      AND json_type(j, '$.payload.decision') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at, message_id) = 1
)"""

_LATEST_FLAG_SQL = """coalesce((
               SELECT arg_max(s.{flag}, (s.received_at, s.status_id)) FROM zone_status_updates s
               WHERE s.zone_id = t.zone_id AND s.received_at <= t.{time} AND s.{flag} IS NOT NULL
           ), {default}) AS {flag}"""


def flags_as_of_sql(time: str) -> str:
    """Return SQL for both zone status flags of row ``t``, as of its ``time`` column."""
    defaults = {"is_under_maintenance": "false", "has_sufficient_volume": "true"}
    return ", ".join(
        _LATEST_FLAG_SQL.format(flag=flag, time=time, default=default)
        for flag, default in defaults.items()
    )


STARTS_WITH_STATUS_CTE = f"""{LOGGED_DECISIONS_CTE},
starts AS MATERIALIZED (
    SELECT event_id, correlation_id, zone_id, received_at AS decided_at, message_id,
           {flags_as_of_sql("received_at")},
           (SELECT max(s.received_at) FROM zone_status_updates s
            WHERE s.zone_id = t.zone_id AND s.received_at <= t.received_at) AS status_at
    FROM logged t WHERE decision = 'START_IRRIGATION'
)"""

FETCHES_CTE = f"""fetches AS (
    SELECT fetch_id, zone_id, fetched_at, http_status,
           coalesce(http_status = 200
               AND json_array_length(j, '$.hourly.temperature_2m') > 0
               AND json_array_length(j, '$.hourly.precipitation_probability') > 0
               AND list_bool_and([t = 'NULL' OR t {IS_NUMBER_SQL}
                                  FOR t IN json_type(j, '$.hourly.temperature_2m[*]')])
               AND list_bool_and([t = 'NULL' OR t {IS_INTEGER_SQL}
                                  FOR t IN json_type(j, '$.hourly.precipitation_probability[*]')]),
               false) AS usable,
           j ->> '$.hourly.time[*]' AS times,
           try_cast(j ->> '$.hourly.temperature_2m[*]' AS DOUBLE[]) AS temperatures,
           try_cast(j ->> '$.hourly.precipitation_probability[*]' AS INTEGER[]) AS probabilities
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS j FROM forecast_documents)
)"""

OUTLOOK_COLUMNS_SQL = """greatest(list_max(probabilities[1:window_hours]), 0) AS rain_probability,
    coalesce(list_sum(temperatures[1:window_hours]), 0) / window_hours AS forecast_temperature"""

# The next two CTEs must come after ``VALID_READINGS_CTE`` in the WITH clause.
VISITS_CTE = """visits AS (
    SELECT v.*, count(r.moisture) AS readings, avg(r.moisture) AS sensor_moisture,
           avg(r.moisture) - probe_moisture AS error
    FROM (
        SELECT sensor_id, date_trunc('minute', checked_at) AS visited_at, count(*) AS checks,
               avg(probe_moisture) AS probe_moisture
        FROM (SELECT DISTINCT * FROM sensor_checks)
        WHERE sensor_id <> '' AND probe_moisture BETWEEN 0 AND 100 GROUP BY ALL
    ) v
    LEFT JOIN valid r ON r.sensor_id = v.sensor_id
     AND r.received_at >= visited_at - INTERVAL 4 MINUTE
     AND r.received_at < visited_at + INTERVAL 1 MINUTE
    GROUP BY v.sensor_id, visited_at, checks, probe_moisture
)"""

CALIBRATED_READINGS_CTE = f"""{VISITS_CTE},
versions AS (
    SELECT sensor_id, visited_at + INTERVAL 1 MINUTE AS valid_from,
           lead(visited_at) OVER in_order + INTERVAL 1 MINUTE AS valid_to,
           count(*) OVER recent AS visits, error AS last_error,
           if(count(*) OVER recent >= 2, median(error) OVER recent, 0) AS moisture_offset
    FROM visits WHERE error IS NOT NULL
    WINDOW in_order AS (PARTITION BY sensor_id ORDER BY visited_at),
           recent AS (PARTITION BY sensor_id ORDER BY visited_at ROWS 4 PRECEDING)
),
calibrated AS (
    SELECT r.*, valid_from AS calibrated_at, coalesce(v.moisture_offset, 0) AS moisture_offset,
           least(greatest(moisture - coalesce(v.moisture_offset, 0), 0), 100) AS calibrated_moisture
    FROM valid r
    ASOF LEFT JOIN versions v ON r.sensor_id = v.sensor_id AND r.received_at >= v.valid_from
)"""
