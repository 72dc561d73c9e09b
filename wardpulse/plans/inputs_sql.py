"""Shared common table expressions (CTEs) for the DuckDB reference queries.

The SQL favours readability over scalability: it sorts each patient's full history and uses joins
freely, so it computes each result independently of the Spark implementation.
"""

ALERT_COLUMNS = """
    patient_id, window_start, window_end,
    ((20 * total + reading_count) // (2 * reading_count)) / 10 AS avg_hr_bpm,
    reading_count, max_heart_rate AS max_hr_bpm"""

FEED_COLUMNS = f"""
    '>>> CLINICAL ALERT <<<' AS alert_type, {ALERT_COLUMNS},
    'Avg HR > 100 bpm sustained across 2 consecutive 2-min windows' AS reason"""

WINDOW_COLUMNS = """
    patient_id, window_start, window_end, avg_heart_rate, reading_count,
    max_heart_rate, min_heart_rate"""


def parse_time_sql(column: str) -> str:
    """Build SQL that parses a timestamp, giving null unless it exactly matches the feed format."""
    parsed = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    return f"CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {column} THEN {parsed} END"


def period_start(timestamp: str, seconds: int | str) -> str:
    """Build SQL that floors a timestamp to the start of its epoch-aligned period."""
    return f"make_timestamp(floor(epoch({timestamp}) / {seconds})::BIGINT * {seconds} * 1000000)"


def windows_cte(source_table: str, cte_name: str = "windows") -> str:
    """Build a CTE of flagged 2-minute windows.

    Consecutive windows with the same ``elevated`` flag share a ``run`` value (gaps and islands).
    """
    return f"""
{cte_name} AS (
    SELECT *,
        lag(window_end) OVER by_time AS prev_end,
        lag(avg_heart_rate) OVER by_time AS prev_avg,
        lead(window_start) OVER by_time AS next_start,
        coalesce(prev_end = window_start AND prev_avg > 100, false) AS prev_elevated,
        elevated AND prev_elevated AS is_alert,
        window_start - INTERVAL 2 MINUTE
            * row_number() OVER (PARTITION BY patient_id, elevated ORDER BY window_start) AS run
    FROM (
        SELECT patient_id, {period_start("event_time", 120)} AS window_start,
            window_start + INTERVAL 2 MINUTE AS window_end,
            sum(heart_rate)::BIGINT AS total, count(*) AS reading_count,
            total / reading_count AS avg_heart_rate, total > 100 * reading_count AS elevated,
            max(heart_rate) AS max_heart_rate, min(heart_rate) AS min_heart_rate
        FROM {source_table} GROUP BY patient_id, window_start)
    WINDOW by_time AS (PARTITION BY patient_id ORDER BY window_start))"""


TIMESTAMPED_READINGS = f"""
timed AS (
    SELECT *, {parse_time_sql("time_text")} AS event_time
    FROM vital_readings WHERE patient_id IS NOT NULL AND event_time IS NOT NULL)"""

READINGS = f"""{TIMESTAMPED_READINGS},
readings AS (
    SELECT *, {period_start("event_time", 120)} AS period,
        period + INTERVAL 2 MINUTE AS period_end
    FROM timed WHERE heart_rate IS NOT NULL)"""

WINDOWS = f"{READINGS}, {windows_cte('readings')}"

WINDOWS_WITH_LIMITS = """
limited AS (
    SELECT w.*, coalesce(l.hr_limit, 100) AS hr_limit, limit_id
    FROM windows w
    LEFT JOIN patient_limits l ON l.patient_id = w.patient_id AND effective_at <= window_start
    QUALIFY 1 = row_number()
        OVER (PARTITION BY w.patient_id, window_start ORDER BY effective_at DESC, limit_id DESC))"""

LIMIT_ALERTS = """
above AS (FROM limited WHERE avg_heart_rate > hr_limit),
limit_alerts AS (
    SELECT patient_id, window_start, window_end, avg_heart_rate, reading_count, hr_limit, limit_id
    FROM above a
    SEMI JOIN above b ON a.patient_id = b.patient_id AND a.window_start = b.window_end)"""

# Windows that the watermark closes when a stream receives all readings in a single batch.
CLOSED_WINDOWS = """
closed AS (
    FROM windows WHERE window_end <= (SELECT max(event_time) FROM readings) - INTERVAL 1 MINUTE)"""

# Unpivot to one row per reading and vital; non-finite values become null.
VITAL_COLUMNS = """
    unnest(['heart_rate', 'spo2', 'systolic_bp', 'diastolic_bp', 'temperature']) AS metric,
    unnest([heart_rate, spo2, systolic_bp, diastolic_bp,
        CASE WHEN isfinite(temperature) THEN temperature END]) AS value"""

RULE_BREACHES = f"""{TIMESTAMPED_READINGS},
rules AS (
    FROM monitor_rules
    WHERE is_active AND direction IN ('above', 'below') AND isfinite(threshold)
        AND window_seconds > 0 AND run_windows > 0),
breaches AS (
    SELECT rule_id, patient_id, window_seconds, run_windows,
        {period_start("event_time", "window_seconds")} AS window_start,
        avg(value) AS avg_value, count(*) AS reading_count
    FROM (SELECT patient_id, event_time, {VITAL_COLUMNS} FROM timed) JOIN rules USING (metric)
    WHERE value IS NOT NULL
    GROUP BY rule_id, patient_id, window_seconds, run_windows, window_start, direction, threshold
    HAVING if(direction = 'above', avg_value - threshold, threshold - avg_value) > 1e-9),
rule_alerts AS (
    SELECT rule_id, patient_id, window_start,
        window_start + to_seconds(window_seconds) AS window_end, avg_value, reading_count
    FROM breaches
    QUALIFY epoch(window_start) - (run_windows::BIGINT - 1) * window_seconds = epoch(
        lag(window_start, run_windows - 1)
            OVER (PARTITION BY rule_id, patient_id ORDER BY window_start)))"""


def _string_field(position: int) -> str:
    return f"nullif(fields[{position}], '')"


def _int_field(position: int) -> str:
    return f"try_cast(regexp_extract(fields[{position}], '^[+-]?[0-9]+$') AS INTEGER)"


FEED = rf"""
files AS (
    SELECT file_id,
        list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda l: trim(l, ' ') <> '') AS lines
    FROM (SELECT DISTINCT file_id, csv_text FROM feed_files)),
split_lines AS (
    SELECT file_id, line_no, list_transform(
        regexp_extract_all(line || ',', '("(?:[^"]|"")*"?|[^,]*),', 1),
        lambda f: if(f LIKE '"%', replace(regexp_extract(f, '^"((?:[^"]|"")*)', 1), '""', '"'), f)
    ) AS fields
    FROM (
        SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)
    WHERE line_no > 1),
feed AS (
    SELECT file_id, line_no, {_string_field(1)} AS "timestamp", {_string_field(2)} AS patient_id,
        {_int_field(3)} AS heart_rate, {_int_field(4)} AS spo2,
        {_int_field(5)} AS systolic_bp, {_int_field(6)} AS diastolic_bp,
        try_cast({_string_field(7)} AS DOUBLE) AS temperature, {_string_field(8)} AS heart_rate_alert,
        {_string_field(9)} AS fall_detection, {_string_field(10)} AS predicted_disease
    FROM split_lines)"""

FEED_READINGS = f"""{FEED},
readings AS (
    SELECT *, {parse_time_sql('"timestamp"')} AS event_time, dropped_at AS received_at,
        {period_start("event_time", 120)} + INTERVAL 2 MINUTE AS period_end
    FROM feed JOIN (SELECT DISTINCT file_id, dropped_at FROM feed_files) USING (file_id)
    WHERE patient_id IS NOT NULL AND heart_rate IS NOT NULL AND event_time IS NOT NULL)"""
