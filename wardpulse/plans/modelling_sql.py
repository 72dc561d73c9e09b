"""DuckDB reference SQL for the ``modelling`` queries that can be expressed in SQL."""

from wardpulse.plans.inputs_sql import READINGS, WINDOWS
from wardpulse.plans.reporting_sql import TIME_TO_FIRST_ALERT

SMOOTHED_HEART_RATE = f"""
WITH {WINDOWS},
series AS (
    SELECT *, count(*) FILTER (window_start >= prev_end + INTERVAL 10 MINUTE)
        OVER (PARTITION BY patient_id ORDER BY window_start) AS part
    FROM windows)
SELECT patient_id, window_start, avg_heart_rate,
    list_reduce(list(avg_heart_rate) OVER so_far, lambda s, mean: 0.25 * mean + 0.75 * s)
        AS smoothed_bpm,
    count(*) OVER so_far AS step_no
FROM series WINDOW so_far AS (PARTITION BY patient_id, part ORDER BY window_start)"""

ALERT_FREE_SURVIVAL = f"""
SELECT *, product(1 - alerted / at_risk) OVER (ORDER BY monitored_minutes) AS alert_free_share
FROM (
    SELECT monitored_minutes,
        (sum(count(*)) OVER (ORDER BY monitored_minutes DESC))::BIGINT AS at_risk,
        count(first_alert_at) AS alerted, count(*) - alerted AS ended
    FROM ({TIME_TO_FIRST_ALERT}) GROUP BY monitored_minutes)"""

LEARNED_ALERT_THRESHOLD = f"""
WITH {READINGS},
tried AS (
    SELECT patient_id, threshold::INTEGER AS learned_threshold, count(*) AS labelled_count,
        count(*) FILTER ((heart_rate > threshold) <> (label = 'high')) AS error_count
    FROM (
        SELECT patient_id, heart_rate, lower(trim(heart_rate_alert, ' ')) AS label,
            unnest(range(60, 161)) AS threshold
        FROM readings)
    WHERE label IN ('high', 'normal') GROUP BY patient_id, threshold)
SELECT patient_id, labelled_count, learned_threshold, error_count,
    max(error_count) FILTER (learned_threshold = 100) OVER (PARTITION BY patient_id)
        AS default_error_count
FROM tried
QUALIFY 1 = row_number() OVER (
    PARTITION BY patient_id
    ORDER BY error_count, abs(learned_threshold - 100), learned_threshold)"""
