"""DuckDB reference SQL for the ``detection`` queries."""

from wardpulse.plans.inputs_sql import (
    FEED_COLUMNS,
    LIMIT_ALERTS,
    WINDOWS_WITH_LIMITS,
    READINGS,
    RULE_BREACHES,
    TIMESTAMPED_READINGS,
    VITAL_COLUMNS,
    WINDOW_COLUMNS,
    WINDOWS,
    period_start,
    windows_cte,
)

WINDOW_TABLE_BACKFILL = f"""
WITH {WINDOWS} SELECT {WINDOW_COLUMNS}, window_start::DATE AS window_date FROM windows"""

ALL_VITALS_WINDOWS = f"""
WITH {TIMESTAMPED_READINGS}
SELECT patient_id, {period_start("event_time", 120)} AS window_start, metric,
    avg(value) AS avg_value, count(*) AS value_count,
    max(value) AS max_value, min(value) AS min_value
FROM (SELECT patient_id, event_time, {VITAL_COLUMNS} FROM timed)
WHERE value IS NOT NULL GROUP BY patient_id, window_start, metric"""

FLAGGED_WINDOWS_BACKFILL = f"""
WITH {WINDOWS}
SELECT {WINDOW_COLUMNS}, elevated AS this_elevated, prev_elevated, is_alert AS sustained_alert
FROM windows"""

ALERT_FEED_BACKFILL = (
    f"WITH {WINDOWS} SELECT {FEED_COLUMNS} FROM windows WHERE is_alert"
)

SUSTAINED_THREE_WINDOWS = f"""
WITH {WINDOWS}
SELECT patient_id, window_start, window_end, window_start - INTERVAL 4 MINUTE AS run_start,
    sum(total) OVER three / sum(reading_count) OVER three AS run_avg_heart_rate,
    (sum(reading_count) OVER three)::BIGINT AS run_reading_count,
    max(max_heart_rate) OVER three AS run_max_heart_rate
FROM windows WHERE elevated
WINDOW three AS (PARTITION BY patient_id, run ORDER BY window_start ROWS 2 PRECEDING)
QUALIFY count(*) OVER three = 3"""

GAP_BRIDGED_ALERTS = f"""
WITH {WINDOWS}
SELECT patient_id, window_start, prev_end - INTERVAL 2 MINUTE AS prev_window_start,
    avg_heart_rate, prev_avg AS prev_avg_heart_rate,
    date_diff('second', prev_end, window_start) AS gap_seconds,
    gap_seconds >= 600 AS past_idle_limit
FROM windows WHERE elevated AND prev_avg > 100 AND prev_end < window_start"""

RULE_ALERTS = f"WITH {RULE_BREACHES} SELECT * FROM rule_alerts"

PATIENT_LIMIT_ALERTS = (
    f"WITH {WINDOWS}, {WINDOWS_WITH_LIMITS}, {LIMIT_ALERTS} SELECT * FROM limit_alerts"
)

ALERT_COOLDOWN_NOTICES = f"""
WITH RECURSIVE {WINDOWS},
alerts AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY window_start) AS place
    FROM windows WHERE is_alert),
walk AS (
    SELECT patient_id, place, window_start AS notice FROM alerts WHERE place = 1
    UNION ALL
    SELECT a.patient_id, a.place,
        if(a.window_start >= notice + INTERVAL 10 MINUTE, a.window_start, notice)
    FROM walk JOIN alerts a ON a.patient_id = walk.patient_id AND a.place = walk.place + 1)
SELECT a.patient_id, window_start, avg_heart_rate, count(*) - 1 AS muted_count
FROM walk JOIN alerts a ON a.patient_id = walk.patient_id AND window_start = notice
GROUP BY a.patient_id, window_start, avg_heart_rate"""

SUDDEN_RISE_ALERTS = f"""
WITH {READINGS}, possible AS (FROM readings WHERE heart_rate BETWEEN 20 AND 250),
{windows_cte("possible")}
SELECT patient_id, window_start, window_end, avg_heart_rate,
    sum(total) OVER hour_before / sum(reading_count) OVER hour_before AS baseline_bpm,
    NOT is_alert AS under_threshold
FROM windows
WINDOW hour_before AS (
    PARTITION BY patient_id ORDER BY window_start
    RANGE BETWEEN INTERVAL 62 MINUTE PRECEDING AND INTERVAL 4 MINUTE PRECEDING)
QUALIFY prev_end = window_start AND count(*) OVER hour_before >= 5
    AND least(avg_heart_rate, prev_avg) - baseline_bpm > 20 + 1e-9"""

MULTI_VITAL_ALERTS = f"""
WITH {TIMESTAMPED_READINGS},
means AS (
    SELECT patient_id, {period_start("event_time", 120)} AS window_start,
        avg(heart_rate) FILTER (heart_rate BETWEEN 20 AND 250) AS pulse,
        avg(spo2) FILTER (spo2 BETWEEN 50 AND 100) AS oxygen,
        avg(systolic_bp) FILTER (systolic_bp BETWEEN 40 AND 260) AS pressure,
        avg(temperature) FILTER (temperature BETWEEN 30 AND 44) - 1e-9 AS warmth
    FROM timed GROUP BY patient_id, window_start),
points AS (
    SELECT patient_id, window_start,
        CASE WHEN pulse <= 40 OR pulse > 130 THEN 3 WHEN pulse > 110 THEN 2
            ELSE (pulse <= 50 OR pulse > 90)::INTEGER END AS heart_rate_points,
        CASE WHEN oxygen <= 91 THEN 3 WHEN oxygen <= 93 THEN 2
            ELSE (oxygen <= 95)::INTEGER END AS spo2_points,
        CASE WHEN pressure <= 90 OR pressure > 219 THEN 3 WHEN pressure <= 100 THEN 2
            ELSE (pressure <= 110)::INTEGER END AS systolic_bp_points,
        CASE WHEN warmth <= 35 THEN 3 WHEN warmth > 39 THEN 2
            ELSE (warmth <= 36 OR warmth > 38)::INTEGER END AS temperature_points
    FROM means),
urgent AS (
    SELECT patient_id, window_start, window_start + INTERVAL 2 MINUTE AS window_end,
        list_sum([heart_rate_points, spo2_points, systolic_bp_points, temperature_points])::INTEGER
            AS score,
        heart_rate_points, spo2_points, systolic_bp_points, temperature_points
    FROM points WHERE score >= 5)
SELECT * FROM urgent a
SEMI JOIN urgent b ON a.patient_id = b.patient_id AND a.window_start = b.window_end"""

EVENTS_SUSTAINED_DAYS = """
WITH high AS (
    SELECT user_id, ts::DATE::TIMESTAMP AS window_start,
        window_start + INTERVAL 1 DAY AS window_end, avg(value) AS avg_value,
        count(*) AS reading_count, max(value) AS max_value, min(value) AS min_value
    FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
    GROUP BY user_id, window_start HAVING avg_value - 50 > 1e-9)
SELECT * FROM high a SEMI JOIN high b ON a.user_id = b.user_id AND a.window_start = b.window_end"""
