"""DuckDB reference SQL for the ``intake`` queries."""

from wardpulse.plans.inputs_sql import (
    FEED,
    FEED_READINGS,
    READINGS,
    TIMESTAMPED_READINGS,
    VITAL_COLUMNS,
    WINDOWS,
    parse_time_sql,
    windows_cte,
)

FEED_CSV_READ = f"WITH {FEED} SELECT * EXCLUDE (line_no) FROM feed"

FEED_STREAM_INGEST = f"""
WITH {FEED_READINGS}
SELECT event_time::DATE AS reading_date, count(*) AS reading_count,
    count(DISTINCT patient_id) AS patient_count, count(DISTINCT file_id) AS file_count,
    sum(heart_rate)::BIGINT AS heart_rate_sum
FROM readings GROUP BY reading_date"""

FEED_FILE_PROFILE = f"""
WITH {FEED}
SELECT file_id, count(line_no) AS row_count, count(*) FILTER (heart_rate > 100) AS elevated_count,
    first("timestamp" ORDER BY line_no) AS first_time_text,
    last("timestamp" ORDER BY line_no) AS last_time_text,
    header IS NOT DISTINCT FROM 'timestamp,patient_id,heart_rate,spo2,systolic_bp,diastolic_bp,'
        || 'temperature,heart_rate_alert,fall_detection,predicted_disease' AS header_ok
FROM (SELECT file_id, lines[1] AS header FROM files) LEFT JOIN feed USING (file_id)
GROUP BY file_id, header"""

DUPLICATE_FEED_FILES = f"""
WITH {FEED}
SELECT file_id, first(file_id) OVER copies AS original_file_id,
    date_diff('second', first(dropped_at) OVER copies, dropped_at) AS delay_seconds,
    len(lines) - 1 AS row_count
FROM (SELECT DISTINCT * FROM feed_files) JOIN files USING (file_id) WHERE row_count > 0
WINDOW copies AS (PARTITION BY csv_text ORDER BY dropped_at, file_id)
QUALIFY file_id <> original_file_id"""

# Each trigger has files_per_trigger slots. A file takes the first free slot once it has arrived.
FEED_BACKLOG_SWEEP = """
WITH queued AS (
    SELECT *, row_number() OVER (PARTITION BY files_per_trigger ORDER BY arrival) AS place
    FROM (
        SELECT floor(epoch(dropped_at) / 30)::BIGINT AS arrival,
            unnest([1, 2, 5, 10, 50, 100, 1000]) AS files_per_trigger
        FROM (SELECT DISTINCT file_id, dropped_at FROM feed_files))),
taken AS (
    SELECT *, place + max(arrival * files_per_trigger - place)
            OVER (PARTITION BY files_per_trigger ORDER BY place) AS turn,
        turn // files_per_trigger - arrival AS waited
    FROM queued)
SELECT files_per_trigger, count(*) FILTER (waited > 0) AS delayed_files,
    greatest(max(turn + 1 - (arrival + 1) * files_per_trigger), 0) AS peak_backlog,
    coalesce(30 * max(waited), 0) AS longest_wait_seconds
FROM (SELECT unnest([1, 2, 5, 10, 50, 100, 1000]) AS files_per_trigger)
LEFT JOIN taken USING (files_per_trigger) GROUP BY files_per_trigger"""

CLEAN_READINGS = f"""
WITH {READINGS}
SELECT arrival_id, event_time, patient_id, heart_rate, spo2, systolic_bp, diastolic_bp,
    temperature, heart_rate_alert, fall_detection, predicted_disease
FROM readings"""

REJECTED_READINGS = f"""
SELECT arrival_id, time_text, patient_id, heart_rate,
    concat_ws(',',
        CASE WHEN patient_id IS NULL THEN 'no_patient' END,
        CASE WHEN heart_rate IS NULL THEN 'no_heart_rate' END,
        CASE WHEN time_text IS NULL THEN 'no_time'
            WHEN {parse_time_sql("time_text")} IS NULL THEN 'bad_time' END) AS reasons
FROM vital_readings WHERE reasons <> ''"""

DAILY_READINGS_SUMMARY = f"""
WITH {READINGS}
SELECT event_time::DATE AS reading_date, count(*) AS reading_count,
    count(DISTINCT patient_id) AS patient_count,
    count(*) FILTER (heart_rate > 100) AS elevated_count,
    ((2000 * elevated_count + reading_count) // (2 * reading_count)) / 10 AS elevated_pct,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM readings GROUP BY reading_date"""

VITALS_QUALITY_PROFILE = f"""
SELECT received_date, metric, count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS missing_count,
    count(*) FILTER (value <= 0) AS non_positive_count,
    min(value) AS min_value, max(value) AS max_value,
    avg(value) AS avg_value, stddev_pop(value) AS stddev_value
FROM (SELECT received_at::DATE AS received_date, {VITAL_COLUMNS} FROM vital_readings)
GROUP BY received_date, metric"""

MONITORING_SESSIONS = f"""
WITH {READINGS},
steps AS (
    SELECT *, date_diff('second',
        lag(event_time) OVER (PARTITION BY patient_id ORDER BY event_time), event_time) AS gap
    FROM readings),
numbered AS (
    SELECT *, count(*) FILTER (gap > 600) OVER (PARTITION BY patient_id ORDER BY event_time) AS part
    FROM steps)
SELECT patient_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS reading_count, coalesce(max(gap) FILTER (gap <= 600), 0) AS longest_gap_seconds,
    count(DISTINCT period) AS window_count,
    date_diff('second', min(period), max(period_end)) // 120 - window_count AS empty_window_count
FROM numbered GROUP BY patient_id, part"""

STUCK_SENSOR_RUNS = f"""
WITH {WINDOWS},
flat AS (
    SELECT *, window_start - INTERVAL 2 MINUTE
        * row_number() OVER (PARTITION BY patient_id, max_heart_rate ORDER BY window_start) AS part
    FROM windows WHERE reading_count >= 3 AND max_heart_rate = min_heart_rate)
SELECT patient_id, min(window_start) AS run_start, max(window_end) AS run_end,
    max_heart_rate AS heart_rate, count(*) AS window_count,
    sum(reading_count)::BIGINT AS reading_count,
    if(max_heart_rate > 100, window_count - 1, 0) AS suspect_alerts
FROM flat GROUP BY patient_id, max_heart_rate, part HAVING window_count >= 2"""

SENSOR_FAULT_ALERTS = f"""
WITH {WINDOWS}, possible AS (FROM readings WHERE heart_rate BETWEEN 20 AND 250),
{windows_cte("possible", "sound")}
SELECT patient_id, window_start, if(w.is_alert, 'caused', 'hidden') AS effect,
    w.reading_count - coalesce(sound.reading_count, 0) AS fault_count,
    w.avg_heart_rate, sound.avg_heart_rate AS sound_avg_heart_rate
FROM windows w LEFT JOIN sound USING (patient_id, window_start)
WHERE w.is_alert <> coalesce(sound.is_alert, false)"""

SPLIT_PATIENT_RECORDS = f"""
WITH {READINGS}
SELECT patient_id, count(*) AS reading_count,
    min(event_time) AS first_time, max(event_time) AS last_time,
    first(patient_id) OVER record AS main_patient_id,
    first(count(*)) OVER record AS main_reading_count
FROM readings WHERE trim(patient_id, ' ') <> '' GROUP BY patient_id
WINDOW record AS (PARTITION BY lower(trim(patient_id, ' ')) ORDER BY count(*) DESC, patient_id)
QUALIFY patient_id <> main_patient_id"""

SHARED_PATIENT_IDS = f"""
WITH {READINGS},
crowded AS (
    SELECT patient_id, period, period_end, (count(DISTINCT event_time) + 23) // 24 AS monitors,
        max(heart_rate) > 100 AND avg(heart_rate) <= 100 AS is_masking
    FROM readings GROUP BY patient_id, period, period_end HAVING monitors > 1)
SELECT patient_id, max(monitors) AS least_monitors, count(*) AS crowded_windows,
    count(*) FILTER (is_masking) AS masking_windows,
    min(period) AS shared_from, max(period_end) AS shared_until
FROM crowded GROUP BY patient_id"""

RESENT_READING_MERGE = f"""
WITH {READINGS}
SELECT patient_id, event_time, arrival_id, heart_rate, spo2, systolic_bp, diastolic_bp, temperature,
    count(*) OVER (PARTITION BY patient_id, event_time) AS version_count
FROM readings
QUALIFY 1 = row_number()
    OVER (PARTITION BY patient_id, event_time ORDER BY received_at DESC, arrival_id DESC)"""

WINDOW_TABLE_LATE_MERGE = f"""
WITH {READINGS}
SELECT patient_id, period AS window_start, period_end AS window_end,
    avg(heart_rate) AS avg_heart_rate, count(*) AS reading_count,
    max(heart_rate) AS max_heart_rate, min(heart_rate) AS min_heart_rate,
    max(received_at::DATE) AS last_delivery, count(DISTINCT received_at::DATE) AS delivery_count
FROM readings GROUP BY patient_id, period, period_end"""

QUARANTINE_REPAIR = rf"""
WITH {READINGS},
rewritten AS (
    SELECT patient_id, heart_rate, trim(time_text, ' ') AS t,
        CASE WHEN regexp_full_match(t, '.{{10}}[ T].{{8}}(\.\d+)?Z?') THEN t[:10] || ' ' || t[12:19]
            WHEN t LIKE '__/__/____ _____'
            THEN concat_ws('-', t[7:10], t[4:5], t[:2] || t[11:] || ':00')
            ELSE t || ':00' END AS text
    FROM vital_readings ANTI JOIN readings USING (arrival_id)
    WHERE patient_id IS NOT NULL AND heart_rate IS NOT NULL),
together AS (
    SELECT patient_id, heart_rate, event_time FROM readings
    UNION ALL
    SELECT patient_id, heart_rate, {parse_time_sql("text")} AS event_time
    FROM rewritten WHERE event_time IS NOT NULL),
{windows_cte("readings", "was")}, {windows_cte("together", "now")}
SELECT patient_id, window_start,
    now.reading_count - coalesce(was.reading_count, 0) AS repaired_count, now.reading_count,
    now.avg_heart_rate, coalesce(was.is_alert, false) AS was_alert, now.is_alert
FROM now LEFT JOIN was USING (patient_id, window_start)
WHERE repaired_count > 0 OR was_alert <> now.is_alert"""

READINGS_RETENTION = f"""
WITH {WINDOWS}
SELECT patient_id, window_start,
    CASE WHEN window_start >= yesterday THEN 'recent'
        WHEN is_alert OR lead(is_alert) OVER (PARTITION BY patient_id ORDER BY window_start)
        THEN 'evidence' ELSE 'summary' END AS tier,
    if(tier = 'summary', 0, reading_count) AS raw_count,
    reading_count, avg_heart_rate, max_heart_rate, min_heart_rate
FROM windows, (SELECT max(received_at)::DATE - 1 AS yesterday FROM vital_readings)"""

RESAMPLED_VITALS = f"""
WITH {TIMESTAMPED_READINGS},
points AS (
    SELECT patient_id, metric, epoch(event_time)::BIGINT AS t, avg(value) AS v,
        lead(t) OVER by_time AS next_t, lead(v) OVER by_time AS next_v
    FROM (SELECT patient_id, event_time, {VITAL_COLUMNS} FROM timed)
    WHERE value IS NOT NULL GROUP BY patient_id, metric, t
    WINDOW by_time AS (PARTITION BY patient_id, metric ORDER BY t)),
spread AS (
    SELECT patient_id, metric, make_timestamp(s * 1000000) AS grid_time,
        if(s = t, v, v + (next_v - v) * (s - t) / (next_t - t)) AS value
    FROM (SELECT *, unnest(range(t, if(next_t - t <= 120, next_t, t + 1))) AS s FROM points)
    WHERE s % 10 = 0)
PIVOT spread ON metric IN ('heart_rate', 'spo2', 'systolic_bp', 'diastolic_bp', 'temperature')
USING max(value)"""
