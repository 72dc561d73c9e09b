"""Schema definitions for all of the library's inputs."""

# The ten fields of the CSV feed, in file order.
FEED_FIELDS = {
    "timestamp": "string",
    "patient_id": "string",
    "heart_rate": "int",
    "spo2": "int",
    "systolic_bp": "int",
    "diastolic_bp": "int",
    "temperature": "double",
    "heart_rate_alert": "string",
    "fall_detection": "string",
    "predicted_disease": "string",
}
FEED_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in FEED_FIELDS.items()
)
FEED_HEADER = ",".join(FEED_FIELDS)

VITALS = ("heart_rate", "spo2", "systolic_bp", "diastolic_bp", "temperature")
LABELS = ("heart_rate_alert", "fall_detection", "predicted_disease")

# Maps source spreadsheet headers to feed field names.
SHEET_HEADER_MAPPING = {
    "Heart Rate (bpm)": "heart_rate",
    "SpO2 Level (%)": "spo2",
    "Systolic Blood Pressure (mmHg)": "systolic_bp",
    "Diastolic Blood Pressure (mmHg)": "diastolic_bp",
    "Body Temperature (°C)": "temperature",
    "Heart Rate Alert": "heart_rate_alert",
    "Fall Detection": "fall_detection",
    "Predicted Disease": "predicted_disease",
}

# Maps the stored spreadsheet table's columns to feed field names. Label columns already match.
SHEET_COLUMN_MAPPING = {
    "heart_rate_bpm": "heart_rate",
    "spo2_level_pct": "spo2",
    "systolic_blood_pressure_mmhg": "systolic_bp",
    "diastolic_blood_pressure_mmhg": "diastolic_bp",
    "body_temperature_c": "temperature",
}

TABLE_SCHEMAS = {
    "vital_readings": """
        arrival_id bigint, received_at timestamp_ntz, time_text string, patient_id string,
        heart_rate int, spo2 int, systolic_bp int, diastolic_bp int, temperature double,
        heart_rate_alert string, fall_detection string, predicted_disease string""",
    "feed_files": "file_id bigint, dropped_at timestamp_ntz, csv_text string",
    "vitals_sheet": """
        row_no bigint, heart_rate_bpm int, spo2_level_pct int, systolic_blood_pressure_mmhg int,
        diastolic_blood_pressure_mmhg int, body_temperature_c double,
        heart_rate_alert string, fall_detection string, predicted_disease string""",
    "patient_limits": """
        limit_id bigint, patient_id string, effective_at timestamp_ntz, hr_limit int""",
    "limit_updates": """
        update_id bigint, entered_at timestamp_ntz, patient_id string, effective_at timestamp_ntz,
        hr_limit int""",
    "monitor_rules": """
        rule_id bigint, metric string, direction string, threshold double,
        window_seconds int, run_windows int, is_active boolean""",
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double",
}


def parse_column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string."""
    return [field.split()[0] for field in schema.split(",")]
