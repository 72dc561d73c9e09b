"""DuckDB reference SQL for the ``monitoring`` queries."""

from wardpulse.plans.inputs_sql import (
    ALERT_COLUMNS,
    CLOSED_WINDOWS,
    FEED_COLUMNS,
    FEED_READINGS,
    LIMIT_ALERTS,
    WINDOWS_WITH_LIMITS,
    READINGS,
    RULE_BREACHES,
    WINDOW_COLUMNS,
    WINDOWS,
    period_start,
    windows_cte,
)


def _delivery_ctes(predicate: str = "true") -> str:
    """Build window CTEs that simulate streaming readings matching ``predicate`` by arrival date."""
    return f"""{READINGS},
admitted AS (SELECT *, received_at::DATE AS delivery FROM readings WHERE {predicate}),
marks AS (
    SELECT delivery,
        max(max(event_time)) OVER (ORDER BY delivery) - INTERVAL 1 MINUTE AS mark_after,
        max(max(event_time))
            OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 1 MINUTE AS mark_before
    FROM admitted GROUP BY delivery),
timely AS (
    FROM admitted JOIN marks USING (delivery) WHERE coalesce(period_end > mark_before, true)),
{windows_cte("timely")},
closed AS (
    SELECT *, (SELECT max(mark_after) FROM marks) AS final_mark
    FROM windows WHERE window_end <= (SELECT max(mark_after) FROM marks))"""


def _live_flags_sql(retention_predicate: str) -> str:
    """Build SQL for the feed's flagged windows over 12 micro-batches and a final empty batch."""
    return f"""
WITH {FEED_READINGS},
listed AS (
    SELECT file_id, dropped_at, (row_number() OVER (ORDER BY dropped_at, file_id) - 1)
        // greatest(5, (count(*) OVER () + 11) // 12) AS turn
    FROM (SELECT DISTINCT file_id, dropped_at FROM feed_files)),
turns AS (
    SELECT turn, clock, lag(clock) OVER (ORDER BY turn) AS clock_before,
        max(latest) OVER (ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 1 MINUTE AS closes,
        max(latest) OVER (ORDER BY turn ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING)
            - INTERVAL 1 MINUTE AS closed_before
    FROM (
        SELECT turn, max(listed.dropped_at) AS clock, max(event_time) AS latest
        FROM listed LEFT JOIN readings USING (file_id) GROUP BY turn
        UNION ALL SELECT 12, NULL, NULL)),
timely AS (
    FROM readings JOIN listed USING (file_id) JOIN turns USING (turn)
    WHERE coalesce(period_end > closed_before, true)),
{windows_cte("timely")},
closed AS (
    SELECT *, turn = lag(turn) OVER by_time OR {retention_predicate} AS remembered
    FROM windows JOIN turns ON window_end <= closes AND coalesce(window_end > closed_before, true)
    WINDOW by_time AS (PARTITION BY patient_id ORDER BY window_start))
SELECT patient_id, window_start, window_end,
    round_even(100 * total / reading_count, 0) / 100 AS avg_heart_rate,
    reading_count, max_heart_rate, elevated AS this_elevated,
    coalesce(remembered AND prev_avg > 100, false) AS prev_elevated,
    coalesce(elevated AND remembered AND prev_avg > 100, false) AS sustained_alert,
    if(remembered, prev_end - INTERVAL 2 MINUTE, NULL) AS prev_window_start
FROM closed"""


MONITOR_ALERTS_TO_CSV = f"""
WITH {FEED_READINGS}, {windows_cte("readings")}, {CLOSED_WINDOWS}
SELECT {FEED_COLUMNS} FROM closed WHERE is_alert"""

MONITOR_LIVE_FLAGS = _live_flags_sql(
    "clock_before <= lag(clock) OVER by_time + INTERVAL 10 MINUTE"
)

# Expected output with processing-time expiry, provided the replay takes under 10 minutes.
FLAGS_WITHOUT_EXPIRY = (
    f"SELECT * EXCLUDE (prev_window_start) FROM ({_live_flags_sql('true')})"
)

MONITOR_WINDOW_VIEW = (
    f"WITH {WINDOWS}, {CLOSED_WINDOWS} SELECT {WINDOW_COLUMNS} FROM closed"
)

MONITOR_FLAGGED_WINDOWS = f"""
WITH {WINDOWS}, {CLOSED_WINDOWS}
SELECT patient_id, window_start, window_end,
    round_even(100 * total / reading_count, 0) / 100 AS avg_heart_rate,
    reading_count, max_heart_rate, elevated AS this_elevated,
    coalesce(prev_avg > 100, false) AS prev_elevated,
    elevated AND coalesce(prev_avg > 100, false) AS sustained_alert
FROM closed"""

MONITOR_RESTART_RECOVERY = (
    f"WITH {_delivery_ctes()} SELECT {ALERT_COLUMNS} FROM closed WHERE is_alert"
)

STREAM_TWO_STAGE_ALERTS = f"""
WITH {WINDOWS}, {CLOSED_WINDOWS}
SELECT window_start::DATE AS window_date, count(*) AS window_count,
    count(*) FILTER (elevated) AS elevated_count, sum(reading_count)::BIGINT AS reading_count,
    count(*) FILTER (is_alert) AS alert_count,
    count(DISTINCT patient_id) FILTER (is_alert) AS alerted_patients
FROM closed GROUP BY window_date"""

STREAM_LATE_DROP_WINDOWS = f"""
WITH {_delivery_ctes()}
SELECT {WINDOW_COLUMNS},
    (SELECT min(delivery) FROM marks WHERE mark_after >= window_end) AS closed_by
FROM closed"""

STREAM_DEDUP_WINDOWS = f"""
WITH {_delivery_ctes()},
once AS (SELECT DISTINCT patient_id, event_time, heart_rate FROM timely),
{windows_cte("once", "distinct_windows")}
SELECT {WINDOW_COLUMNS} FROM distinct_windows
WHERE window_end <= (SELECT max(mark_after) FROM marks)"""

STREAM_IDLE_RESET = f"""
WITH {_delivery_ctes()}
SELECT patient_id, window_start, window_end, avg_heart_rate, reading_count,
    date_diff('second', prev_end, window_start) AS gap_seconds
FROM closed WHERE elevated AND prev_avg > 100 AND gap_seconds < 600"""

STREAM_ALERT_EPISODES = f"""
WITH {_delivery_ctes()}
SELECT patient_id, min(window_start) AS episode_start, max(window_end) AS episode_end,
    count(*) AS window_count, max(max_heart_rate) AS peak_heart_rate,
    if(max(next_start) = episode_end, 'recovery', 'no_data') AS ended_by
FROM closed WHERE elevated GROUP BY patient_id, run, final_mark
HAVING window_count >= 2 AND episode_end + INTERVAL 2 MINUTE <= final_mark"""

STREAM_SILENCE_NOTICES = f"""
WITH {_delivery_ctes()}
SELECT patient_id, window_end AS silent_since, avg_heart_rate AS last_avg_heart_rate,
    elevated AS was_elevated
FROM closed WHERE window_end + INTERVAL 10 MINUTE <= least(final_mark, next_start)"""

STREAM_WARD_CENSUS = f"""
WITH {_delivery_ctes()}
SELECT window_start, count(*) AS patient_count, count(*) FILTER (elevated) AS elevated_count,
    count(*) FILTER (is_alert) AS alert_count
FROM closed GROUP BY window_start"""

STREAM_COOLDOWN_NOTICES = f"""
WITH RECURSIVE {_delivery_ctes()},
alerts AS MATERIALIZED (SELECT {ALERT_COLUMNS} FROM closed WHERE is_alert),
notices AS (
    SELECT patient_id, min(window_end) AS window_end FROM alerts GROUP BY patient_id
    UNION ALL
    SELECT patient_id, min(a.window_end) FROM notices n JOIN alerts a USING (patient_id)
    WHERE a.window_end >= n.window_end + INTERVAL 10 MINUTE GROUP BY patient_id)
SELECT patient_id, window_end, avg_hr_bpm FROM notices JOIN alerts USING (patient_id, window_end)"""

STREAM_PATIENT_LIMIT_ALERTS = f"""
WITH {_delivery_ctes()}, {WINDOWS_WITH_LIMITS}, {LIMIT_ALERTS}
SELECT * FROM limit_alerts WHERE window_end <= (SELECT max(mark_after) FROM marks)"""

STREAM_LIMIT_UPDATES = f"""
WITH {_delivery_ctes()},
dated AS (
    SELECT *, (SELECT min(delivery) FROM marks WHERE mark_after >= window_end) AS closed_by
    FROM closed),
judged AS (
    SELECT w.patient_id, window_start, window_end, avg_heart_rate, reading_count,
        coalesce(u.hr_limit, 100) AS hr_limit, update_id
    FROM dated w
    LEFT JOIN limit_updates u ON u.patient_id = w.patient_id AND effective_at <= window_start
        AND entered_at::DATE <= closed_by
    QUALIFY 1 = row_number() OVER (
        PARTITION BY w.patient_id, window_start
        ORDER BY effective_at DESC, entered_at DESC, update_id DESC)),
above AS (FROM judged WHERE avg_heart_rate > hr_limit)
FROM above a SEMI JOIN above b ON a.patient_id = b.patient_id AND a.window_start = b.window_end"""

STREAM_FALL_ESCALATIONS = f"""
WITH {_delivery_ctes()},
falls AS (
    SELECT patient_id, period AS window_start, count(*) AS fall_count
    FROM timely WHERE lower(trim(fall_detection, ' ')) = 'yes' GROUP BY patient_id, period)
SELECT patient_id, window_start, window_end, avg_heart_rate, reading_count, fall_count,
    max(window_end) FILTER (is_alert) OVER earlier AS last_alert_at
FROM closed LEFT JOIN falls USING (patient_id, window_start)
WINDOW earlier AS (
    PARTITION BY patient_id ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY fall_count > 0 AND window_start < last_alert_at + INTERVAL 10 MINUTE"""

STREAM_CLOCK_GUARD = f"""
WITH {_delivery_ctes("event_time <= received_at + INTERVAL 1 MINUTE")}
SELECT {ALERT_COLUMNS} FROM closed WHERE is_alert"""

STREAM_PATIENT_STATUS = f"""
WITH {_delivery_ctes()}
SELECT patient_id, window_end AS last_window_end, avg_heart_rate AS last_avg_heart_rate,
    count(*) FILTER (elevated) OVER (PARTITION BY patient_id, elevated, run) AS run_windows,
    count(*) FILTER (is_alert) OVER patient AS alert_count,
    max(window_end) FILTER (is_alert) OVER patient AS last_alert_end
FROM closed WINDOW patient AS (PARTITION BY patient_id)
QUALIFY window_end = max(window_end) OVER patient"""

STREAM_BACKFILL_HANDOVER = f"""
WITH {WINDOWS}, {CLOSED_WINDOWS}
SELECT patient_id, window_start, window_end, avg_heart_rate, reading_count, produced_by
FROM (
    SELECT *, 'backfill' AS produced_by FROM windows WHERE window_start < '2025-03-01'
    UNION ALL
    SELECT *, 'stream' FROM closed WHERE window_start >= '2025-03-01')
WHERE is_alert"""

STREAM_RULE_ALERTS = f"""
WITH {RULE_BREACHES}
SELECT * FROM rule_alerts
WHERE window_end <= (SELECT max(event_time) FROM timed) - INTERVAL 1 MINUTE"""

STREAM_EVENTS_SUSTAINED = f"""
WITH used AS (FROM events WHERE event_type IS NOT NULL AND ts IS NOT NULL AND isfinite(value)),
high AS (
    SELECT event_type, {period_start("ts", 1800)} AS window_start,
        window_start + INTERVAL 30 MINUTE AS window_end, avg(value) AS avg_value,
        count(*) AS reading_count, max(value) AS max_value
    FROM used GROUP BY event_type, window_start HAVING avg_value - 50 > 1e-9)
SELECT * FROM high a
SEMI JOIN high b ON a.event_type = b.event_type AND a.window_start = b.window_end
WHERE a.window_end <= (SELECT max(ts) FROM used) - INTERVAL 1 HOUR"""
