"""DuckDB reference SQL for the ``reporting`` queries."""

from wardpulse.plans.inputs_sql import (
    WINDOWS_WITH_LIMITS,
    READINGS,
    WINDOWS,
    period_start,
)

THRESHOLD_SWEEP = f"""
WITH {WINDOWS},
thresholds AS (SELECT unnest(range(90, 131, 5))::INTEGER AS threshold),
runs AS (
    SELECT threshold, patient_id, count(*) AS length
    FROM (
        SELECT threshold, patient_id, window_start - INTERVAL 2 MINUTE
            * row_number() OVER (PARTITION BY threshold, patient_id ORDER BY window_start) AS part
        FROM windows JOIN thresholds ON avg_heart_rate > threshold)
    GROUP BY threshold, patient_id, part),
grid AS (SELECT threshold, unnest([1, 2, 3, 4, 5]) AS run_windows FROM thresholds)
SELECT grid.threshold, run_windows,
    coalesce(sum(length - run_windows + 1), 0)::BIGINT AS alert_count,
    count(length) AS episode_count, count(DISTINCT patient_id) AS patient_count
FROM grid LEFT JOIN runs ON runs.threshold = grid.threshold AND length >= run_windows
GROUP BY grid.threshold, run_windows"""

WINDOW_LENGTH_SWEEP = f"""
WITH {READINGS},
lengths AS (SELECT unnest([30, 60, 120, 300, 600]) AS window_seconds),
windows AS (
    SELECT window_seconds, patient_id, floor(epoch(event_time) / window_seconds) AS slot,
        count(*) AS readings, avg(heart_rate) > 100 AS elevated
    FROM (SELECT *, unnest([30, 60, 120, 300, 600]) AS window_seconds FROM readings)
    GROUP BY window_seconds, patient_id, slot),
flagged AS (
    SELECT *, elevated AND lag(elevated) OVER w AND lag(slot) OVER w = slot - 1 AS is_alert
    FROM windows WINDOW w AS (PARTITION BY window_seconds, patient_id ORDER BY slot))
SELECT window_seconds, count(slot) AS window_count,
    count(*) FILTER (readings = 1) AS single_reading_windows,
    count(*) FILTER (elevated) AS elevated_count, count(*) FILTER (is_alert) AS alert_count,
    count(DISTINCT patient_id) FILTER (is_alert) AS patient_count
FROM lengths LEFT JOIN flagged USING (window_seconds) GROUP BY window_seconds"""

SLIDING_ONLY_ALERTS = f"""
WITH {READINGS},
high AS (
    SELECT patient_id, floor(epoch(event_time) / 30)::BIGINT * 30 - shift AS start
    FROM (SELECT *, unnest([0, 30, 60, 90]) AS shift FROM readings)
    GROUP BY patient_id, start HAVING avg(heart_rate) > 100),
sliding AS (
    FROM high a SEMI JOIN high b ON a.patient_id = b.patient_id AND b.start = a.start - 30),
tumbling AS (
    FROM high a SEMI JOIN high b ON a.patient_id = b.patient_id AND b.start = a.start - 120
    WHERE a.start % 120 = 0),
unconfirmed AS (
    FROM sliding s ANTI JOIN tumbling t
    ON s.patient_id = t.patient_id AND s.start < t.start + 120 AND t.start - 120 < s.start + 120)
SELECT patient_id,
    (SELECT count(*) FROM sliding WHERE patient_id = p.patient_id) AS sliding_alerts,
    (SELECT count(*) FROM tumbling WHERE patient_id = p.patient_id) AS tumbling_alerts,
    (SELECT count(*) FROM unconfirmed WHERE patient_id = p.patient_id) AS unconfirmed_alerts
FROM (SELECT DISTINCT patient_id FROM readings) p"""

SUPPRESSED_SPIKES = f"""
WITH {WINDOWS},
quiet AS (
    FROM windows
    QUALIFY NOT elevated OR count(*) OVER (PARTITION BY patient_id, elevated, run) = 1)
SELECT q.patient_id, window_start, if(elevated, 'lone_window', 'averaged_out') AS spike_kind,
    reading_count, count(*) AS high_count, avg_heart_rate, max_heart_rate AS peak_heart_rate,
    min(event_time) FILTER (heart_rate = max_heart_rate) AS peak_time
FROM quiet q JOIN readings r ON r.patient_id = q.patient_id AND period = window_start
WHERE heart_rate > 100 GROUP BY ALL"""

ALERT_LABEL_SCORES = f"""
WITH {WINDOWS},
truth AS (
    SELECT patient_id, period AS window_start,
        count(*) FILTER (label = 'high') > count(*) FILTER (label = 'normal') AS positive
    FROM (SELECT *, lower(trim(heart_rate_alert, ' ')) AS label FROM readings)
    WHERE label IN ('high', 'normal') GROUP BY patient_id, period),
scored AS (
    SELECT positive, unnest(['any_reading', 'window_mean', 'sustained']) AS detector,
        unnest([max_heart_rate > 100, elevated, is_alert]) AS fires
    FROM windows JOIN truth USING (patient_id, window_start))
SELECT detector,
    count(*) FILTER (fires AND positive) AS true_positives,
    count(*) FILTER (fires AND NOT positive) AS false_positives,
    count(*) FILTER (NOT fires AND positive) AS false_negatives,
    count(*) FILTER (NOT fires AND NOT positive) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_share,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_share
FROM (SELECT unnest(['any_reading', 'window_mean', 'sustained']) AS detector)
LEFT JOIN scored USING (detector) GROUP BY detector"""

LIMIT_ENTRY_AUDIT = f"""
WITH {WINDOWS}, {WINDOWS_WITH_LIMITS},
compared AS (
    SELECT limit_id, is_alert, coalesce(
        avg_heart_rate > hr_limit AND prev_end = window_start
        AND prev_avg > lag(hr_limit) OVER (PARTITION BY patient_id ORDER BY window_start),
        false) AS by_limit
    FROM limited)
SELECT limit_id, patient_id, hr_limit, count(is_alert) AS window_count,
    count(*) FILTER (by_limit AND NOT is_alert) AS added_alerts,
    count(*) FILTER (is_alert AND NOT by_limit) AS silenced_alerts,
    CASE WHEN patient_id IS NULL OR effective_at IS NULL THEN 'incomplete'
        WHEN hr_limit NOT BETWEEN 20 AND 250 THEN 'implausible'
        WHEN window_count = 0 THEN 'unused' END AS finding
FROM patient_limits LEFT JOIN compared USING (limit_id)
GROUP BY limit_id, patient_id, effective_at, hr_limit"""

ALERT_EPISODES = f"""
WITH {WINDOWS}
SELECT patient_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
    row_number() OVER (PARTITION BY patient_id ORDER BY min(window_start)) AS episode_no,
    count(*) AS window_count, sum(windows.reading_count)::BIGINT AS reading_count,
    sum(total) / sum(windows.reading_count) AS avg_heart_rate,
    max(max_heart_rate) AS peak_heart_rate,
    if(max(next_start) = episode_end, 'recovery', 'no_data') AS ended_by
FROM windows WHERE elevated GROUP BY patient_id, run HAVING window_count >= 2"""

TIME_TO_FIRST_ALERT = f"""
WITH {WINDOWS},
starts AS (SELECT patient_id, min(event_time) AS first_reading_at FROM readings GROUP BY ALL),
alerts AS (
    SELECT patient_id, min(window_end) FILTER (is_alert) AS first_alert_at
    FROM windows GROUP BY ALL)
SELECT patient_id, first_reading_at, first_alert_at,
    date_diff('second', first_reading_at, first_alert_at) AS seconds_to_alert,
    2 * count(*) AS monitored_minutes
FROM windows JOIN starts USING (patient_id) JOIN alerts USING (patient_id)
WHERE coalesce(window_end <= first_alert_at, true) GROUP BY ALL"""

EPISODE_ONSET_PROFILE = f"""
WITH {WINDOWS},
onsets AS (
    SELECT patient_id, min(window_start) AS onset FROM windows WHERE elevated
    GROUP BY patient_id, run HAVING count(*) >= 2),
means AS (
    SELECT patient_id, period,
        avg(heart_rate) FILTER (heart_rate BETWEEN 20 AND 250) AS avg_heart_rate,
        avg(spo2) FILTER (spo2 BETWEEN 50 AND 100) AS avg_spo2,
        avg(systolic_bp) FILTER (systolic_bp BETWEEN 40 AND 260) AS avg_systolic_bp,
        avg(diastolic_bp) FILTER (diastolic_bp BETWEEN 20 AND 180) AS avg_diastolic_bp,
        avg(temperature) FILTER (temperature BETWEEN 30 AND 44) AS avg_temperature
    FROM readings GROUP BY patient_id, period)
SELECT date_diff('second', onset, period) AS offset_seconds, count(*) AS episode_count,
    avg(COLUMNS('^avg_'))
FROM onsets JOIN means USING (patient_id) WHERE abs(offset_seconds) <= 600
GROUP BY offset_seconds"""

ALERT_EVIDENCE_READINGS = f"""
WITH {WINDOWS},
causes AS (
    SELECT patient_id, window_start, unnest(['previous', 'current']) AS window_role,
        unnest([window_start - INTERVAL 2 MINUTE, window_start]) AS period
    FROM windows WHERE is_alert)
SELECT patient_id, window_start, arrival_id, event_time, heart_rate, spo2, window_role
FROM causes JOIN readings USING (patient_id, period)"""

FALLS_AFTER_ALERTS = f"""
WITH {WINDOWS}
SELECT arrival_id, r.patient_id, event_time AS fall_time, max(window_end) AS last_alert_at,
    count(*) FILTER (window_end >= event_time - INTERVAL 10 MINUTE) AS recent_alert_count
FROM readings r
LEFT JOIN (FROM windows WHERE is_alert) a
    ON a.patient_id = r.patient_id AND window_end <= event_time
WHERE lower(trim(fall_detection, ' ')) = 'yes' GROUP BY arrival_id, r.patient_id, event_time"""

PATIENT_DAILY_BURDEN = f"""
WITH {WINDOWS},
dated AS (
    SELECT *, window_start::DATE AS window_date,
        count(*) OVER (PARTITION BY patient_id, window_date, elevated, run) AS run_length
    FROM windows)
SELECT patient_id, window_date, 2 * count(*) AS monitored_minutes,
    2 * count(*) FILTER (elevated) AS elevated_minutes, count(*) FILTER (is_alert) AS alert_count,
    2 * max(if(elevated, run_length, 0)) AS longest_run_minutes,
    sum(if(elevated, 2 * (avg_heart_rate - 100), 0)) AS excess_beats
FROM dated GROUP BY patient_id, window_date"""

TOP_ALERTING_PATIENTS = f"""
WITH {WINDOWS},
totals AS (
    SELECT window_start::DATE AS alert_date, patient_id, count(*) AS alert_count,
        max(max_heart_rate) AS peak_heart_rate
    FROM windows WHERE is_alert GROUP BY ALL)
SELECT alert_date, (row_number() OVER ranking)::INTEGER AS rank_no, * EXCLUDE (alert_date)
FROM totals
WINDOW ranking AS (
    PARTITION BY alert_date ORDER BY alert_count DESC, peak_heart_rate DESC, patient_id)
QUALIFY rank_no <= 10"""

ALERT_CENSUS = f"""
WITH {WINDOWS},
placed AS (
    SELECT *,
        row_number() OVER (PARTITION BY patient_id, elevated, run ORDER BY window_start) AS nth
    FROM windows),
periods AS (
    SELECT window_start, count(*) AS patient_count, count(*) FILTER (elevated) AS elevated_count,
        count(*) FILTER (is_alert) AS alert_count,
        count(*) FILTER (is_alert AND nth = 2) AS new_alert_count
    FROM placed GROUP BY window_start)
SELECT *, (sum(alert_count) OVER (ORDER BY window_start RANGE INTERVAL 58 MINUTE PRECEDING))::BIGINT
    AS alerts_last_hour
FROM periods"""

WINDOW_ROLLUP = f"""
WITH {WINDOWS},
periods AS (
    SELECT *, unnest(['hour', 'day']) AS grain,
        unnest([{period_start("window_start", 3600)}, window_start::DATE::TIMESTAMP])
            AS period_start
    FROM windows)
SELECT patient_id, grain, period_start, count(*) AS window_count,
    count(*) FILTER (elevated) AS elevated_count,
    sum(periods.reading_count)::BIGINT AS reading_count,
    sum(total) / sum(periods.reading_count) AS avg_heart_rate,
    max(periods.max_heart_rate) AS max_heart_rate, min(periods.min_heart_rate) AS min_heart_rate
FROM periods GROUP BY patient_id, grain, period_start"""

ALERTS_BY_DISEASE = f"""
WITH {WINDOWS},
labels AS (
    SELECT patient_id, lower(trim(predicted_disease, ' ')) AS label
    FROM readings WHERE label <> '' GROUP BY patient_id, label
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY count(*) DESC, label) = 1)
SELECT coalesce(label, '(none)') AS disease, count(DISTINCT patient_id) AS patient_count,
    count(DISTINCT patient_id) FILTER (is_alert) AS alerted_patients, count(*) AS window_count,
    count(*) FILTER (is_alert) AS alert_count, 30 * alert_count / window_count AS alerts_per_hour
FROM windows LEFT JOIN labels USING (patient_id) GROUP BY disease"""
