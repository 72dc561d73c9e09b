"""DuckDB reference SQL for the ``preparation`` queries."""

from wardpulse.plans.inputs_sql import CLOSED_WINDOWS, FEED_COLUMNS, windows_cte

_PREPARED = """
prepared AS (
    SELECT row_no, row_number() OVER (ORDER BY row_no) - 1 AS row_index,
        TIMESTAMP '2024-06-01' + to_seconds(10 * row_index) AS event_time,
        printf('P%03d', row_index % 20 + 1) AS patient_id,
        heart_rate_bpm AS heart_rate, spo2_level_pct AS spo2,
        systolic_blood_pressure_mmhg AS systolic_bp, diastolic_blood_pressure_mmhg AS diastolic_bp,
        body_temperature_c AS temperature, heart_rate_alert, fall_detection, predicted_disease
    FROM vitals_sheet)"""

PREPARE_SHEET_READINGS = f"""
WITH {_PREPARED}
SELECT strftime(event_time, '%Y-%m-%d %H:%M:%S') AS "timestamp",
    * EXCLUDE (row_no, row_index, event_time)
FROM prepared"""

PREPARE_SUMMARY = f"""
WITH {_PREPARED}
SELECT count(*) AS row_count, count(DISTINCT patient_id) AS patient_count,
    count(*) FILTER (heart_rate > 100) AS elevated_count,
    ((2000 * elevated_count + row_count) // nullif(2 * row_count, 0)) / 10 AS elevated_pct,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM prepared"""

SHEET_FIRST_ROWS = f"""
WITH {_PREPARED}
SELECT * EXCLUDE (event_time, patient_id) FROM prepared WHERE row_index < 10000"""

REPLAY_SLICE_EXPORT = f"""
WITH {_PREPARED}
SELECT row_index // 50 + 1 AS slice_no, printf('batch_%05d.csv', slice_no) AS file_name,
    count(*) AS row_count, count(*) FILTER (heart_rate > 100) AS elevated_count,
    min(event_time) AS first_time, max(event_time) AS last_time
FROM prepared GROUP BY slice_no"""

SHEET_TO_ALERTS = f"""
WITH {_PREPARED}, readings AS (FROM prepared WHERE heart_rate IS NOT NULL),
{windows_cte("readings")}, {CLOSED_WINDOWS}
SELECT {FEED_COLUMNS} FROM closed WHERE is_alert"""
