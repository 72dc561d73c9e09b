"""DuckDB reference SQL for the ``lateness`` queries that have exact results."""

from wardpulse.plans.inputs_sql import READINGS, period_start, windows_cte

_ARRIVAL_CTES = f"""{READINGS},
triggered AS (SELECT *, {period_start("received_at", 30)} AS trigger_start FROM readings),
triggers AS (
    SELECT trigger_start, max(event_time) AS latest,
        max(max(event_time))
            OVER (ORDER BY trigger_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM triggered GROUP BY trigger_start),
arrived AS (
    SELECT *, seen - INTERVAL 1 MINUTE AS watermark_at,
        coalesce(period_end <= watermark_at, false) AS is_late
    FROM triggered JOIN triggers USING (trigger_start)),
timely AS (FROM arrived WHERE NOT is_late)"""

LATE_READING_AUDIT = f"""
WITH {_ARRIVAL_CTES}
SELECT arrival_id, patient_id, event_time, period_end AS window_end, watermark_at,
    date_diff('second', period_end, watermark_at) AS missed_by_seconds
FROM arrived WHERE is_late"""

WATERMARK_DELAY_SWEEP = f"""
WITH {_ARRIVAL_CTES},
windows AS (
    SELECT delay_seconds, patient_id, count(*) AS readings,
        count(*) FILTER (period_end <= seen - to_seconds(delay_seconds)) AS late
    FROM (SELECT *, unnest([0, 30, 60, 120, 300, 600, 3600]) AS delay_seconds FROM arrived)
    GROUP BY delay_seconds, patient_id, period HAVING late > 0)
SELECT delay_seconds, coalesce(sum(late), 0)::BIGINT AS late_readings,
    count(*) FILTER (late < readings) AS damaged_windows,
    count(*) FILTER (late = readings) AS lost_windows, count(DISTINCT patient_id) AS patient_count
FROM (SELECT unnest([0, 30, 60, 120, 300, 600, 3600]) AS delay_seconds)
LEFT JOIN windows USING (delay_seconds) GROUP BY delay_seconds"""

ALERT_LATENCY = f"""
WITH {_ARRIVAL_CTES}, {windows_cte("timely")},
closings AS (
    SELECT window_end, min(trigger_start) + INTERVAL 30 SECOND AS raised_at
    FROM (SELECT DISTINCT window_end FROM windows)
    JOIN triggers ON latest >= window_end + INTERVAL 1 MINUTE GROUP BY window_end)
SELECT patient_id, window_end, raised_at,
    date_diff('second', window_end, raised_at) AS latency_seconds
FROM windows JOIN closings USING (window_end) WHERE is_alert"""

MONITOR_STATE_LOAD = f"""
WITH {_ARRIVAL_CTES},
windows AS (
    SELECT *,
        (SELECT min(trigger_start) FROM triggers WHERE latest >= period_end + INTERVAL 1 MINUTE)
            AS closed
    FROM (SELECT patient_id, period_end, min(trigger_start) AS opened FROM timely GROUP BY ALL))
SELECT trigger_start + INTERVAL 30 SECOND AS trigger_end,
    count(*) FILTER (opened = trigger_start) AS opened_windows,
    count(*) FILTER (closed = trigger_start) AS closed_windows,
    count(opened) FILTER (coalesce(closed > trigger_start, true)) AS open_windows,
    count(DISTINCT patient_id) FILTER (closed <= trigger_start) AS remembered_patients
FROM triggers
LEFT JOIN windows ON trigger_start
    BETWEEN opened AND coalesce(closed + INTERVAL 10 MINUTE, 'infinity')
GROUP BY trigger_start"""

LATE_ALERT_CORRECTIONS = f"""
WITH {_ARRIVAL_CTES}, {windows_cte("readings", "whole")}, {windows_cte("timely", "live")}
SELECT patient_id, window_start,
    CASE WHEN whole.is_alert AND live.is_alert IS NOT TRUE THEN 'missed'
        WHEN live.is_alert AND NOT whole.is_alert THEN 'retracted'
        WHEN live.is_alert AND live.reading_count <> whole.reading_count THEN 'revised'
    END AS correction,
    coalesce(live.reading_count, 0) AS live_count, whole.reading_count AS full_count,
    live.avg_heart_rate AS live_avg, whole.avg_heart_rate AS full_avg
FROM whole LEFT JOIN live USING (patient_id, window_start) WHERE correction IS NOT NULL"""

CLOCK_SKEW_BY_PATIENT = f"""
WITH {READINGS}
SELECT patient_id, count(*) AS reading_count, min(lag) AS min_lag_seconds,
    list_sort(list(lag))[(count(*) + 1) // 2] AS median_lag_seconds, max(lag) AS max_lag_seconds,
    count(*) FILTER (lag < -60) AS ahead_count, count(*) FILTER (lag > 60) AS behind_count
FROM (
    SELECT patient_id, date_diff('second', event_time, date_trunc('second', received_at)) AS lag
    FROM readings)
GROUP BY patient_id"""
