"""Reference SQL for the report jobs, written for DuckDB over the same tables.

Each constant states what one report returns in plain SQL over views named after the
tables (log_lines, equipment, equipment_sensors, file_arrivals, log_blobs). The test
suite runs them with DuckDB and compares the Spark jobs' rows against them; they are
an independent statement of the expected result, not part of the Spark plans.
Timestamps are returned as UTC wall-clock values.
"""

from __future__ import annotations

# Typed reading of every line: the same field shapes as sensorlogs.functions.grammar.
PARSED_LINES_CTE = r"""
parts AS (
  SELECT file_name, line_no, value,
         regexp_extract(value, '([0-9]{1,4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})',
                        ['y', 'mo', 'd', 'h', 'mi', 's']) AS tp,
         regexp_extract(value, 'sensor\[([0-9]+)\]', 1) AS sensor_token,
         regexp_extract(value, '(?s)temperature[ \t\n\x0B\f\r](-?[0-9]+.[0-9]+)', 1) AS temperature_token,
         regexp_extract(value, '(?s)vibration[ \t\n\x0B\f\r](-?[0-9]+.[0-9]+)', 1) AS vibration_token
  FROM log_lines
),
parsed AS (
  SELECT file_name, line_no, value,
         CASE WHEN length(tp.y) = 4 THEN
           try_strptime(tp.y || '-' || lpad(tp.mo, 2, '0') || '-' || lpad(tp.d, 2, '0') || ' ' ||
                        lpad(tp.h, 2, '0') || ':' || lpad(tp.mi, 2, '0') || ':' || lpad(tp.s, 2, '0'),
                        '%Y-%m-%d %H:%M:%S') END AS event_timestamp,
         TRY_CAST(NULLIF(sensor_token, '') AS BIGINT) AS sensor_id,
         TRY_CAST(NULLIF(temperature_token, '') AS DOUBLE) AS temperature,
         TRY_CAST(NULLIF(vibration_token, '') AS DOUBLE) AS vibration
  FROM parts
)
"""

# Loaded rows: parsed lines joined to the wiring list and the asset register.
ENRICHED_CTE = PARSED_LINES_CTE + r""",
enriched AS (
  SELECT e.equipment_id, e.code, e.group_name, s.sensor_id, p.event_timestamp,
         p.temperature, p.vibration, CAST(p.event_timestamp AS DATE) AS event_date,
         p.file_name, p.line_no
  FROM equipment e
  JOIN equipment_sensors s ON e.equipment_id = s.equipment_id
  JOIN parsed p ON p.sensor_id = s.sensor_id
),
failures AS (
  SELECT equipment_id, event_timestamp, count(*) AS readings
  FROM enriched WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
)
"""

TOKENS_OF_LINES = r"""
SELECT file_name, line_no,
       regexp_extract(value, '([0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})', 1) AS ts_token,
       regexp_extract(value, 'sensor\[([0-9]+)\]', 1) AS sensor_token,
       regexp_extract(value, '(?s)temperature[ \t\n\x0B\f\r](-?[0-9]+.[0-9]+)', 1) AS temperature_token,
       regexp_extract(value, '(?s)vibration[ \t\n\x0B\f\r](-?[0-9]+.[0-9]+)', 1) AS vibration_token
FROM log_lines
"""

TYPED_READINGS_OF_LINES = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, line_no, event_timestamp, sensor_id, temperature, vibration FROM parsed
"""

SENSOR_LOOKUP = """
SELECT e.equipment_id, e.code, e.group_name, s.sensor_id
FROM equipment e JOIN equipment_sensors s ON e.equipment_id = s.equipment_id
"""

LOADED_READINGS = "WITH " + ENRICHED_CTE + """
SELECT equipment_id, code, group_name, sensor_id, event_timestamp, temperature, vibration, event_date
FROM enriched
"""

EQUIPMENT_LOG_ROWS = "WITH " + ENRICHED_CTE + """
SELECT equipment_id, code, group_name, sensor_id, event_timestamp, temperature, vibration
FROM enriched
"""

DAILY_GROUP_STATS = "WITH " + ENRICHED_CTE + """
SELECT group_name, event_date, count(*) AS readings,
       avg(temperature) AS temperature_avg, min(temperature) AS temperature_min,
       max(temperature) AS temperature_max, avg(vibration) AS vibration_avg,
       max(abs(vibration)) AS vibration_max_abs
FROM enriched WHERE event_date IS NOT NULL GROUP BY 1, 2
"""

EQUIPMENT_DAILY_STATS = "WITH " + ENRICHED_CTE + """
SELECT equipment_id, event_date, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       count(DISTINCT event_timestamp) AS failures, max(temperature) AS temperature_max,
       max(abs(vibration)) AS vibration_max_abs
FROM enriched WHERE event_date IS NOT NULL GROUP BY 1, 2
"""

FAILURE_EVENTS = "WITH " + ENRICHED_CTE + """
SELECT equipment_id, event_timestamp, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       max(temperature) AS temperature_max, max(abs(vibration)) AS vibration_max_abs
FROM enriched WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
"""

FAILURE_SUSPECTS = "WITH " + ENRICHED_CTE + """
, peaks AS (
  SELECT equipment_id, event_timestamp, sensor_id, max(temperature) AS t, max(abs(vibration)) AS v
  FROM enriched WHERE event_timestamp IS NOT NULL GROUP BY ALL
), known AS (
  SELECT *, avg(t) OVER earlier AS ut, avg(v) OVER earlier AS uv FROM peaks
  WINDOW earlier AS (PARTITION BY equipment_id, sensor_id ORDER BY event_timestamp
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY equipment_id, event_timestamp
                               ORDER BY round(abs(t - ut), 6) DESC NULLS LAST, sensor_id) AS by_t,
         row_number() OVER (PARTITION BY equipment_id, event_timestamp
                            ORDER BY round(abs(v - uv), 6) DESC NULLS LAST, sensor_id) AS by_v
  FROM known
)
SELECT equipment_id, event_timestamp,
       max(sensor_id) FILTER (WHERE by_t = 1 AND t - ut IS NOT NULL) AS temperature_sensor,
       max(t) FILTER (WHERE by_t = 1 AND t - ut IS NOT NULL) AS temperature,
       max(ut) FILTER (WHERE by_t = 1 AND t - ut IS NOT NULL) AS usual_temperature,
       max(sensor_id) FILTER (WHERE by_v = 1 AND v - uv IS NOT NULL) AS vibration_sensor,
       max(v) FILTER (WHERE by_v = 1 AND v - uv IS NOT NULL) AS vibration,
       max(uv) FILTER (WHERE by_v = 1 AND v - uv IS NOT NULL) AS usual_vibration
FROM ranked GROUP BY 1, 2
"""

FAILURE_COUNTS_BY_EQUIPMENT = "WITH " + ENRICHED_CTE + """
SELECT equipment_id, count(*) AS failures, min(event_timestamp) AS first_failure,
       max(event_timestamp) AS last_failure,
       count(DISTINCT CAST(event_timestamp AS DATE)) AS failure_days
FROM failures GROUP BY 1
"""

TOP_FAILING_EQUIPMENT = "WITH " + ENRICHED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY failures DESC, equipment_id) AS INTEGER) AS rank,
       equipment_id, failures
FROM (SELECT equipment_id, count(*) AS failures FROM failures GROUP BY 1)
QUALIFY rank <= 10
"""

TIME_BETWEEN_FAILURES = "WITH " + ENRICHED_CTE + """
, gaps AS (
  SELECT equipment_id, event_timestamp,
         epoch(event_timestamp) - epoch(lag(event_timestamp) OVER (PARTITION BY equipment_id ORDER BY event_timestamp)) AS gap
  FROM failures
)
SELECT equipment_id, count(*) AS failures,
       (epoch(max(event_timestamp)) - epoch(min(event_timestamp))) / 3600.0 / (count(*) - 1) AS mean_gap_hours,
       CAST(min(gap) AS BIGINT) AS min_gap_seconds, CAST(max(gap) AS BIGINT) AS max_gap_seconds
FROM gaps GROUP BY 1 HAVING count(*) >= 2
"""

FAILURE_EPISODES = "WITH " + ENRICHED_CTE + """
, flagged AS (
  SELECT *, CASE WHEN lag(event_timestamp) OVER w IS NULL
                   OR epoch(event_timestamp) - epoch(lag(event_timestamp) OVER w) > 1800 THEN 1 ELSE 0 END AS new_episode
  FROM failures WINDOW w AS (PARTITION BY equipment_id ORDER BY event_timestamp)
), numbered AS (
  SELECT *, sum(new_episode) OVER (PARTITION BY equipment_id ORDER BY event_timestamp) AS episode
  FROM flagged
)
SELECT equipment_id, min(event_timestamp) AS episode_start, max(event_timestamp) AS episode_end,
       count(*) AS failures, sum(readings) AS readings
FROM numbered GROUP BY equipment_id, episode
"""

FAILURE_RANK_IN_GROUP = "WITH " + ENRICHED_CTE + """
, per AS (
  SELECT group_name, equipment_id, count(DISTINCT event_timestamp) AS failures
  FROM enriched WHERE group_name IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT group_name, equipment_id, failures,
       CAST(dense_rank() OVER (PARTITION BY group_name ORDER BY failures DESC) AS INTEGER) AS rank
FROM per
"""

FAILURE_COMPLETENESS = "WITH " + ENRICHED_CTE + """
, wired AS (
  SELECT equipment_id, count(DISTINCT sensor_id) AS sensors_wired
  FROM equipment_sensors WHERE sensor_id IS NOT NULL GROUP BY 1
), reported AS (
  SELECT equipment_id, event_timestamp, count(DISTINCT sensor_id) AS sensors_reporting
  FROM enriched WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
)
SELECT r.equipment_id, r.event_timestamp, r.sensors_reporting,
       coalesce(w.sensors_wired, 0) AS sensors_wired,
       r.sensors_reporting = coalesce(w.sensors_wired, 0) AS complete
FROM reported r LEFT JOIN wired w USING (equipment_id)
"""

CO_FAILING_EQUIPMENT_PAIRS = "WITH " + ENRICHED_CTE + """
, gf AS (
  SELECT DISTINCT group_name, equipment_id, event_timestamp FROM enriched
  WHERE group_name IS NOT NULL AND event_timestamp IS NOT NULL
)
SELECT a.group_name, a.equipment_id AS equipment_a, b.equipment_id AS equipment_b, count(*) AS co_failures
FROM gf a JOIN gf b ON a.group_name = b.group_name AND a.equipment_id < b.equipment_id
 AND abs(epoch(a.event_timestamp) - epoch(b.event_timestamp)) <= 60
GROUP BY 1, 2, 3
"""

HOURLY_READING_COUNTS = "WITH " + ENRICHED_CTE + """
SELECT date_trunc('hour', event_timestamp) AS hour_start, group_name, count(*) AS readings
FROM enriched WHERE event_timestamp IS NOT NULL GROUP BY 1, 2
"""

GROUP_EQUIPMENT_ROLLUP = "WITH " + ENRICHED_CTE + """
SELECT CASE grouping(group_name, equipment_id) WHEN 0 THEN 'equipment' WHEN 1 THEN 'group' ELSE 'total' END AS level,
       group_name, equipment_id, count(*) AS readings, avg(temperature) AS temperature_avg
FROM enriched GROUP BY ROLLUP (group_name, equipment_id)
"""

TEMPERATURE_HISTOGRAM = "WITH " + PARSED_LINES_CTE + """
SELECT CAST(floor(temperature / 10) * 10 AS DOUBLE) AS bin_start, count(*) AS lines
FROM parsed WHERE temperature IS NOT NULL GROUP BY 1
"""

TEMPERATURE_PERCENTILES_BY_GROUP = "WITH " + ENRICHED_CTE + """
, ranked AS (
  SELECT group_name, temperature,
         row_number() OVER (PARTITION BY group_name ORDER BY temperature) AS k,
         count(*) OVER (PARTITION BY group_name) AS n
  FROM enriched WHERE temperature IS NOT NULL
)
SELECT group_name, max(n) AS n,
       max(CASE WHEN k = ceil(0.5 * n) THEN temperature END) AS p50,
       max(CASE WHEN k = ceil(0.95 * n) THEN temperature END) AS p95
FROM ranked GROUP BY 1
"""

TEMPERATURE_VIBRATION_CORRELATION = "WITH " + ENRICHED_CTE + """
SELECT group_name, count(*) AS n,
       CASE WHEN count(*) >= 2 AND var_samp(temperature) > 0 AND var_samp(vibration) > 0
            THEN corr(temperature, vibration) END AS correlation
FROM enriched WHERE temperature IS NOT NULL AND vibration IS NOT NULL GROUP BY 1
"""

TEMPERATURE_ZSCORE_OUTLIERS = "WITH " + ENRICHED_CTE + """
, g AS (
  SELECT group_name, avg(temperature) AS m, stddev_pop(temperature) AS sd
  FROM enriched WHERE temperature IS NOT NULL GROUP BY 1
)
SELECT e.group_name, e.equipment_id, e.sensor_id, e.event_timestamp, e.temperature,
       (e.temperature - g.m) / g.sd AS z
FROM enriched e JOIN g ON e.group_name IS NOT DISTINCT FROM g.group_name
WHERE e.temperature IS NOT NULL AND g.sd > 0 AND abs((e.temperature - g.m) / g.sd) > 3
"""

TEMPERATURE_TREND_BY_EQUIPMENT = "WITH " + ENRICHED_CTE + """
SELECT equipment_id, count(*) AS n,
       CASE WHEN count(*) >= 2 AND min(event_timestamp) < max(event_timestamp)
            THEN regr_slope(temperature, epoch(event_timestamp) / 86400.0) END AS slope_per_day
FROM enriched WHERE event_timestamp IS NOT NULL AND temperature IS NOT NULL GROUP BY 1
"""

NORMALIZED_GROUP_STATS = "WITH " + ENRICHED_CTE + r"""
SELECT upper(regexp_replace(group_name, '^\s+|\s+$', '', 'g')) AS group_key, count(*) AS readings,
       count(DISTINCT equipment_id) AS equipment, avg(temperature) AS temperature_avg
FROM enriched GROUP BY 1
"""

NULL_RATES_BY_DAY = "WITH " + ENRICHED_CTE + """
SELECT event_date, count(*) AS rows, count(*) FILTER (WHERE temperature IS NULL) AS null_temperature,
       count(*) FILTER (WHERE vibration IS NULL) AS null_vibration,
       count(*) FILTER (WHERE temperature IS NULL) / count(*) AS null_temperature_share
FROM enriched GROUP BY 1
"""

DEDUPE_READINGS = "WITH " + ENRICHED_CTE + """
SELECT equipment_id, code, group_name, sensor_id, event_timestamp, temperature, vibration,
       CAST(event_timestamp AS DATE) AS event_date, count(*) AS copies
FROM enriched GROUP BY equipment_id, code, group_name, sensor_id, event_timestamp, temperature, vibration
"""

LATE_PARTITION_UPDATES = "WITH " + ENRICHED_CTE + """
, uploads AS (
  SELECT name, CAST(min(time_created AT TIME ZONE 'UTC') AS DATE) AS upload_day FROM file_arrivals GROUP BY 1
)
SELECT event_date, count(*) AS rows, count(*) FILTER (WHERE upload_day > event_date) AS late_rows
FROM enriched JOIN uploads ON enriched.file_name = uploads.name
WHERE event_date IS NOT NULL GROUP BY 1
"""

PARSE_QUALITY_BY_FILE = "WITH " + ENRICHED_CTE + """
, loaded AS (SELECT file_name, line_no, count(*) AS n FROM enriched GROUP BY 1, 2)
SELECT p.file_name, count(*) AS lines,
       count(*) FILTER (WHERE p.sensor_id IS NULL) AS no_sensor,
       count(*) FILTER (WHERE p.sensor_id IS NOT NULL AND l.n IS NULL) AS unknown_sensor,
       count(*) FILTER (WHERE p.event_timestamp IS NULL) AS null_time,
       count(*) FILTER (WHERE p.temperature IS NULL) AS null_temperature,
       count(*) FILTER (WHERE p.vibration IS NULL) AS null_vibration,
       CAST(coalesce(sum(l.n), 0) AS BIGINT) AS loaded_rows
FROM parsed p LEFT JOIN loaded l ON p.file_name = l.file_name AND p.line_no = l.line_no
GROUP BY 1
"""

QUARANTINED_LINES = "WITH " + ENRICHED_CTE + """
, loaded AS (SELECT DISTINCT file_name, line_no FROM enriched)
SELECT p.file_name, p.line_no, p.value,
       CASE WHEN p.sensor_id IS NULL THEN 'no_sensor' ELSE 'unknown_sensor' END AS reason
FROM parsed p ANTI JOIN loaded l ON p.file_name = l.file_name AND p.line_no = l.line_no
"""

SENSOR_LATEST_READING = "WITH " + PARSED_LINES_CTE + """
SELECT sensor_id, event_timestamp AS last_seen, temperature, vibration, file_name, line_no
FROM parsed WHERE sensor_id IS NOT NULL AND event_timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY event_timestamp DESC, file_name DESC, line_no DESC) = 1
"""

ROLLING_SENSOR_TEMPERATURE = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, line_no, sensor_id, event_timestamp, temperature,
       count(*) OVER w AS n_1h, avg(temperature) OVER w AS avg_1h
FROM parsed WHERE sensor_id IS NOT NULL AND event_timestamp IS NOT NULL AND temperature IS NOT NULL
WINDOW w AS (PARTITION BY sensor_id ORDER BY event_timestamp
             RANGE BETWEEN INTERVAL 3600 SECONDS PRECEDING AND CURRENT ROW)
"""

SENSOR_READING_GAPS = "WITH " + PARSED_LINES_CTE + """
, t AS (SELECT DISTINCT sensor_id, event_timestamp FROM parsed
        WHERE sensor_id IS NOT NULL AND event_timestamp IS NOT NULL),
g AS (SELECT sensor_id, lag(event_timestamp) OVER (PARTITION BY sensor_id ORDER BY event_timestamp) AS gap_start,
             event_timestamp AS gap_end FROM t)
SELECT sensor_id, gap_start, gap_end, (epoch(gap_end) - epoch(gap_start)) / 86400.0 AS gap_days
FROM g WHERE epoch(gap_end) - epoch(gap_start) > 604800
"""

VIBRATION_JUMPS = "WITH " + PARSED_LINES_CTE + """
, v AS (
  SELECT file_name, line_no, sensor_id, event_timestamp, vibration,
         lag(vibration) OVER (PARTITION BY sensor_id ORDER BY event_timestamp, file_name, line_no) AS previous_vibration
  FROM parsed WHERE sensor_id IS NOT NULL AND event_timestamp IS NOT NULL AND vibration IS NOT NULL
)
SELECT * FROM v WHERE abs(vibration - previous_vibration) > 15.0
"""

DAILY_HOTTEST_SENSORS = "WITH " + PARSED_LINES_CTE + """
, peaks AS (
  SELECT CAST(event_timestamp AS DATE) AS day, sensor_id, max(temperature) AS peak FROM parsed
  WHERE sensor_id IS NOT NULL AND event_timestamp IS NOT NULL AND temperature IS NOT NULL GROUP BY 1, 2
)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY peak DESC, sensor_id) AS INTEGER) AS rank,
       sensor_id, peak
FROM peaks QUALIFY rank <= 3
"""

TOP_SENSORS_BY_LINES = "WITH " + PARSED_LINES_CTE + """
, c AS (SELECT sensor_id, count(*) AS lines FROM parsed WHERE sensor_id IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, sensor_id) AS INTEGER) AS rank, sensor_id, lines,
       lines / (SELECT sum(lines) FROM c) AS share
FROM c QUALIFY rank <= 10
"""

HEAVY_HITTER_SENSORS = "WITH " + PARSED_LINES_CTE + """
, c AS (SELECT sensor_id, count(*) AS lines FROM parsed WHERE sensor_id IS NOT NULL GROUP BY 1)
SELECT sensor_id, lines AS est_lines FROM c WHERE lines >= 0.01 * (SELECT sum(lines) FROM c)
"""

UNMAPPED_SENSOR_IDS = "WITH " + PARSED_LINES_CTE + """
SELECT sensor_id, count(*) AS lines, min(event_timestamp) AS first_seen, max(event_timestamp) AS last_seen,
       count(DISTINCT file_name) AS files
FROM parsed WHERE sensor_id IS NOT NULL
  AND sensor_id NOT IN (SELECT sensor_id FROM equipment_sensors WHERE sensor_id IS NOT NULL)
GROUP BY 1
"""

SILENT_SENSORS = "WITH " + PARSED_LINES_CTE + """
SELECT sensor_id, list_sort(list(DISTINCT equipment_id)) AS equipment_ids
FROM equipment_sensors WHERE sensor_id IS NOT NULL
  AND sensor_id NOT IN (SELECT sensor_id FROM parsed WHERE sensor_id IS NOT NULL)
GROUP BY 1
"""

LATE_ROWS_BY_FILE = "WITH " + PARSED_LINES_CTE + """
, up AS (SELECT name, min(time_created AT TIME ZONE 'UTC') AS uploaded FROM file_arrivals GROUP BY 1)
SELECT p.file_name, up.uploaded, count(p.event_timestamp) AS timed_lines,
       count(*) FILTER (WHERE p.event_timestamp < up.uploaded - INTERVAL 24 HOURS) AS late_lines,
       min(p.event_timestamp) AS oldest_event
FROM parsed p JOIN up ON p.file_name = up.name GROUP BY 1, 2
"""

LEVEL_COUNTS_BY_DAY = "WITH " + PARSED_LINES_CTE + r"""
, w AS (
  SELECT CAST(event_timestamp AS DATE) AS day,
         upper(list_filter(regexp_split_to_array(value, '[^\p{L}]+'),
                           lambda x: lower(x) IN ('info', 'warn', 'error', 'critical'))[1]) AS level
  FROM parsed
)
SELECT day, level, count(*) AS lines FROM w GROUP BY 1, 2
"""

REPEATED_LOG_LINES = """
SELECT file_name, value, count(*) AS occurrences, min(line_no) AS first_line_no, max(line_no) AS last_line_no
FROM log_lines GROUP BY 1, 2 HAVING count(*) >= 2
"""

DUPLICATE_UPLOAD_CONTENT = """
WITH f AS (
  SELECT file_name, count(*) AS lines, string_agg(value, chr(10) ORDER BY line_no) AS body
  FROM log_lines GROUP BY 1
), g AS (
  SELECT lines, body, count(*) AS members, min(file_name) AS group_first FROM f GROUP BY 1, 2
)
SELECT f.file_name, f.lines, g.members - 1 AS twins, g.group_first
FROM f JOIN g ON f.lines = g.lines AND f.body = g.body WHERE g.members >= 2
"""

ORPHAN_SENSOR_MAPPINGS = """
SELECT equipment_id, sensor_id, count(*) AS wiring_rows FROM equipment_sensors
WHERE equipment_id NOT IN (SELECT equipment_id FROM equipment) GROUP BY 1, 2
"""

EQUIPMENT_WITHOUT_SENSORS = """
SELECT equipment_id, count(*) AS records FROM equipment
WHERE equipment_id NOT IN (SELECT equipment_id FROM equipment_sensors WHERE sensor_id IS NOT NULL)
GROUP BY 1
"""

MULTI_MAPPED_SENSORS = """
SELECT sensor_id, list_sort(list(DISTINCT equipment_id)) AS equipment_ids, count(*) AS wiring_rows
FROM equipment_sensors WHERE sensor_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT equipment_id) >= 2
"""

CONFLICTING_EQUIPMENT_RECORDS = """
SELECT equipment_id, count(*) AS records,
       count(DISTINCT code) + max(CASE WHEN code IS NULL THEN 1 ELSE 0 END) AS codes,
       count(DISTINCT group_name) + max(CASE WHEN group_name IS NULL THEN 1 ELSE 0 END) AS groups,
       codes > 1 OR groups > 1 AS conflicting
FROM equipment GROUP BY 1 HAVING count(*) >= 2
"""

OBJECT_VERSIONS = """
SELECT bucket, name, generation,
       arg_min(message_id, (published_at, message_id)) AS message_id,
       arg_min(size, (published_at, message_id)) AS size,
       arg_min(content_type, (published_at, message_id)) AS content_type,
       arg_min(content_encoding, (published_at, message_id)) AS content_encoding,
       arg_min(time_created AT TIME ZONE 'UTC', (published_at, message_id)) AS time_created,
       min(published_at AT TIME ZONE 'UTC') AS first_published_at,
       count(*) AS deliveries
FROM file_arrivals GROUP BY 1, 2, 3
"""

DAILY_UPLOAD_VOLUME = "WITH o AS (" + OBJECT_VERSIONS + """)
SELECT CAST(time_created AS DATE) AS day, count(*) AS uploads, sum(size) AS bytes,
       count(*) FILTER (WHERE content_encoding = 'gzip') AS gzip_uploads,
       count(*) FILTER (WHERE size = 0) AS empty_uploads
FROM o GROUP BY 1
"""

UPLOAD_LATENCY = "WITH " + PARSED_LINES_CTE + """
, v AS (
  SELECT name, generation, arg_min(time_created AT TIME ZONE 'UTC', (published_at, message_id)) AS time_created,
         min(published_at AT TIME ZONE 'UTC') AS first_published_at
  FROM file_arrivals GROUP BY 1, 2
), newest AS (SELECT file_name, max(event_timestamp) AS newest_event FROM parsed GROUP BY 1)
SELECT v.name, v.generation, v.time_created, v.first_published_at,
       epoch(v.first_published_at) - epoch(v.time_created) AS notify_delay_seconds,
       n.newest_event, epoch(v.time_created) - epoch(n.newest_event) AS upload_lag_seconds
FROM v JOIN newest n ON v.name = n.file_name
"""

SEARCH_LOG_LINES = """
SELECT file_name, line_no, value FROM log_lines WHERE contains(lower(value), lower('bus reset'))
"""

LINES_OF_FILES = """
SELECT file_name, value FROM log_lines
"""

WIRING_ROWS = """
SELECT equipment_id, sensor_id FROM equipment_sensors
"""

EQUIPMENT_ROWS = """
SELECT equipment_id, code, group_name FROM equipment
"""

BACKFILLED_DAYS = "WITH " + ENRICHED_CTE + """
SELECT equipment_id, code, group_name, sensor_id, event_timestamp, temperature, vibration, event_date
FROM enriched WHERE event_date BETWEEN DATE '2026-01-05' AND DATE '2026-01-11'
"""

READINGS_OF_EQUIPMENT_ONE_CODE = "WITH " + ENRICHED_CTE + """
SELECT equipment_id, code, group_name, sensor_id, event_timestamp, temperature, vibration, event_date
FROM enriched
WHERE lower(code) = (SELECT lower(min(trim(code))) FROM equipment WHERE equipment_id = 1)
"""

NOTIFICATIONS_BY_MESSAGE = """
SELECT DISTINCT message_id, bucket, name, generation, size, content_type, content_encoding,
       time_created AT TIME ZONE 'UTC' AS time_created, published_at AT TIME ZONE 'UTC' AS published_at
FROM file_arrivals
"""

TEMPERATURE_ALERTS = "WITH RECURSIVE " + ENRICHED_CTE + """
, cand AS (
  SELECT equipment_id, sensor_id, event_timestamp AS t, max(temperature) AS temperature
  FROM enriched WHERE event_timestamp IS NOT NULL AND temperature > 120.0 GROUP BY 1, 2, 3
), alerts AS (
  SELECT equipment_id, sensor_id, min(t) AS t FROM cand GROUP BY 1, 2
  UNION ALL
  SELECT c.equipment_id, c.sensor_id, min(c.t)
  FROM alerts a JOIN cand c ON c.equipment_id = a.equipment_id AND c.sensor_id = a.sensor_id
   AND c.t >= a.t + INTERVAL 900 SECONDS
  GROUP BY 1, 2
)
SELECT a.equipment_id, a.sensor_id, a.t AS alert_time, c.temperature
FROM alerts a JOIN cand c ON c.equipment_id = a.equipment_id AND c.sensor_id = a.sensor_id AND c.t = a.t
"""

FAILURE_HOUR_PROFILE = "WITH " + ENRICHED_CTE + """
, f AS (SELECT DISTINCT group_name, equipment_id, event_timestamp FROM enriched WHERE event_timestamp IS NOT NULL),
per AS (SELECT group_name, CAST(hour(event_timestamp) AS INTEGER) AS hour_of_day, count(*) AS failures
        FROM f GROUP BY 1, 2)
SELECT group_name, hour_of_day, failures, failures / sum(failures) OVER (PARTITION BY group_name) AS share
FROM per
"""

SHARED_CODES = """
SELECT upper(code) AS code_key, list_sort(list(DISTINCT equipment_id)) AS equipment_ids,
       count(DISTINCT code) AS spellings, count(*) AS records
FROM equipment GROUP BY 1 HAVING count(DISTINCT equipment_id) >= 2
"""

TIMESTAMP_TOKENS = r"""
SELECT file_name, line_no,
       regexp_extract(value, '([0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})', 1) AS ts_token
FROM log_lines
"""

SENSOR_TOKENS = r"""
SELECT file_name, line_no, regexp_extract(value, 'sensor\[([0-9]+)\]', 1) AS sensor_token FROM log_lines
"""

TEMPERATURE_TOKENS = r"""
SELECT file_name, line_no,
       regexp_extract(value, '(?s)temperature[ \t\n\x0B\f\r](-?[0-9]+.[0-9]+)', 1) AS temperature_token
FROM log_lines
"""

VIBRATION_TOKENS = r"""
SELECT file_name, line_no,
       regexp_extract(value, '(?s)vibration[ \t\n\x0B\f\r](-?[0-9]+.[0-9]+)', 1) AS vibration_token
FROM log_lines
"""

TIMESTAMPS_OF_LINES = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, line_no, event_timestamp FROM parsed
"""

TEMPERATURES_OF_LINES = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, line_no, temperature FROM parsed
"""

VIBRATIONS_OF_LINES = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, line_no, vibration FROM parsed
"""

SENSOR_KEYS_OF_LINES = "WITH " + PARSED_LINES_CTE + """
SELECT file_name, line_no, sensor_id FROM parsed
"""

CLEANED_LOGS_VIEW = "WITH " + PARSED_LINES_CTE + """
SELECT event_timestamp, sensor_id, temperature, vibration FROM parsed
"""

LOADED_READINGS_TWICE = "WITH " + ENRICHED_CTE + """
SELECT equipment_id, code, group_name, sensor_id, event_timestamp, temperature, vibration, event_date
FROM enriched
UNION ALL
SELECT equipment_id, code, group_name, sensor_id, event_timestamp, temperature, vibration, event_date
FROM enriched
"""

SENSOR_DAILY_HEALTH = "WITH " + PARSED_LINES_CTE + """
SELECT sensor_id, CAST(event_timestamp AS DATE) AS day, count(*) AS lines,
       count(*) FILTER (WHERE temperature IS NULL) AS no_temperature,
       count(*) FILTER (WHERE vibration IS NULL) AS no_vibration,
       max(temperature) AS temperature_max
FROM parsed WHERE sensor_id IS NOT NULL AND event_timestamp IS NOT NULL GROUP BY 1, 2
"""

EQUIPMENT_LOG_AS_OF = "WITH " + PARSED_LINES_CTE + """
, times AS (SELECT DISTINCT exported_at AT TIME ZONE 'UTC' AS t FROM wiring_exports), timed AS (
  SELECT *, coalesce((SELECT max(t) FROM times WHERE t <= event_timestamp), (SELECT min(t) FROM times)) AS exported_at
  FROM parsed
)
SELECT e.equipment_id, e.code, e.group_name, w.sensor_id, p.event_timestamp, p.temperature, p.vibration,
       CAST(p.event_timestamp AS DATE) AS event_date, p.exported_at
FROM timed p JOIN wiring_exports w ON w.sensor_id = p.sensor_id AND w.exported_at AT TIME ZONE 'UTC' = p.exported_at
JOIN equipment e ON e.equipment_id = w.equipment_id
"""

LOOKUP_DRIFT = """
WITH ends AS (SELECT min(exported_at) AS a, max(exported_at) AS b FROM wiring_exports), sides AS (
  SELECT sensor_id,
         coalesce(list_sort(list(DISTINCT equipment_id) FILTER (WHERE exported_at = a)), []) AS equipment_before,
         coalesce(list_sort(list(DISTINCT equipment_id) FILTER (WHERE exported_at = b)), []) AS equipment_after
  FROM wiring_exports, ends WHERE sensor_id IS NOT NULL AND exported_at IN (a, b) GROUP BY 1
)
SELECT *, equipment_before <> equipment_after AS changed FROM sides
"""

REWIRING_PATCH = "WITH " + PARSED_LINES_CTE + """
, ends AS (SELECT min(exported_at) AS a, max(exported_at) AS b FROM wiring_exports), versions AS (
  SELECT e.equipment_id, e.code, e.group_name, w.sensor_id, p.event_timestamp, p.temperature, p.vibration,
         CAST(p.event_timestamp AS DATE) AS event_date,
         CAST(w.exported_at = b AS INTEGER) - CAST(w.exported_at = a AS INTEGER) AS side
  FROM wiring_exports w CROSS JOIN ends JOIN equipment e USING (equipment_id) JOIN parsed p ON p.sensor_id = w.sensor_id
)
SELECT equipment_id, code, group_name, sensor_id, event_timestamp, temperature, vibration, event_date,
       CAST(sum(side) AS BIGINT) AS copies
FROM versions GROUP BY ALL HAVING sum(side) <> 0
"""

WIRING_HISTORY = """
WITH times AS (
  SELECT t, lag(t) OVER (ORDER BY t) AS earlier FROM (SELECT DISTINCT exported_at AS t FROM wiring_exports)
), wired AS (
  SELECT DISTINCT sensor_id, equipment_id, exported_at AS t FROM wiring_exports WHERE sensor_id IS NOT NULL
), starts AS (
  SELECT w.* FROM wired w JOIN times USING (t) LEFT JOIN wired p
    ON p.sensor_id = w.sensor_id AND p.equipment_id = w.equipment_id AND p.t = times.earlier WHERE p.t IS NULL
)
SELECT sensor_id, equipment_id, s.t AS valid_from,
       (SELECT min(x.t) FROM times x WHERE x.t > s.t AND NOT EXISTS (
          SELECT 1 FROM wired w WHERE w.sensor_id = s.sensor_id AND w.equipment_id = s.equipment_id AND w.t = x.t)) AS valid_to
FROM starts s
"""

FAILURE_SURVIVAL = "WITH episodes AS (" + FAILURE_EPISODES + """
), spans AS (
  SELECT equipment_id, episode_end, lead(episode_start) OVER (PARTITION BY equipment_id ORDER BY episode_start) AS following,
         max(episode_end) OVER () AS newest FROM episodes
), intervals AS (
  SELECT group_name, following IS NOT NULL AS closed,
         CAST(floor((epoch(coalesce(following, newest)) - epoch(episode_end)) / 86400) AS INTEGER) AS days
  FROM spans JOIN (SELECT DISTINCT equipment_id, group_name FROM equipment) USING (equipment_id)
), steps AS (
  SELECT f.group_name, f.days, count(*) AS failures,
         (SELECT count(*) FROM intervals i WHERE i.group_name IS NOT DISTINCT FROM f.group_name AND i.days >= f.days) AS at_risk
  FROM intervals f WHERE closed GROUP BY 1, 2
)
SELECT group_name, days, at_risk, failures,
       product(1 - failures / at_risk) OVER (PARTITION BY group_name ORDER BY days) AS survival
FROM steps
"""

LOG_LINE_FORMATS = "WITH " + PARSED_LINES_CTE + r"""
SELECT regexp_replace(value, '[\p{L}\p{Nd}]*\p{Nd}[\p{L}\p{Nd}]*', '#', 'g') AS format, count(*) AS lines,
       count(*) FILTER (WHERE sensor_id IS NULL) AS no_sensor, count(*) FILTER (WHERE event_timestamp IS NULL) AS null_time,
       count(*) FILTER (WHERE temperature IS NULL) AS null_temperature,
       count(*) FILTER (WHERE vibration IS NULL) AS null_vibration,
       arg_min(value, (file_name, line_no)) AS example
FROM parsed GROUP BY 1
"""

WAREHOUSE_ROWS = "WITH " + ENRICHED_CTE + """
SELECT equipment_id, code, group_name, sensor_id, event_timestamp, temperature, vibration FROM enriched
"""
