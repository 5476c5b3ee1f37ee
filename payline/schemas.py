"""Column lists and schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Staged spreadsheet lines arrive as text; ids are numbers assigned by the upload pipeline.
STAGING_SCHEMA = T.StructType(
    [
        T.StructField("personnel_number", T.StringType()),
        T.StructField("compensation_type", T.StringType()),
        T.StructField("award_date", T.StringType()),
        T.StructField("target_value", T.StringType()),
        T.StructField("paid_value", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("qc_status_code", T.StringType()),
        T.StructField("pipeline_processing_id", T.LongType()),
        T.StructField("file_processing_id", T.LongType()),
    ]
)

COMPENSATION_COLUMNS = [
    "compensation_id",
    "id_payee",
    "personnel_number",
    "payroll_type",
    "award_date",
    "end_date",
    "target_value",
    "target_value_min",
    "target_value_max",
    "paid_date",
    "paid_value",
    "currency",
    "id_user",
    "parent_id",
    "created_date",
    "modification_date",
    "pipeline_processing_id",
    "file_processing_id",
]

COMPENSATION_SCHEMA = T.StructType(
    [
        T.StructField("compensation_id", T.LongType()),
        T.StructField("id_payee", T.LongType()),
        T.StructField("personnel_number", T.StringType()),
        T.StructField("payroll_type", T.StringType()),
        T.StructField("award_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("target_value", T.DecimalType(18, 2)),
        T.StructField("target_value_min", T.DecimalType(18, 2)),
        T.StructField("target_value_max", T.DecimalType(18, 2)),
        T.StructField("paid_date", T.DateType()),
        T.StructField("paid_value", T.DecimalType(18, 2)),
        T.StructField("currency", T.StringType()),
        T.StructField("id_user", T.LongType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("created_date", T.TimestampNTZType()),
        T.StructField("modification_date", T.TimestampNTZType()),
        T.StructField("pipeline_processing_id", T.LongType()),
        T.StructField("file_processing_id", T.LongType()),
    ]
)

MAPPING_COLUMNS = [
    "id",
    "year",
    "payroll_type_code",
    "target_field_code",
    "paid_field_code",
    "target_min_field_code",
    "target_max_field_code",
    "plan_id",
]

# Mapping column holding the field code of each role, in the order roles are reported.
MAPPING_ROLES = [
    ("target", "target_field_code"),
    ("paid", "paid_field_code"),
    ("target_min", "target_min_field_code"),
    ("target_max", "target_max_field_code"),
]

FORM_KEY = ["id_ind", "id_field", "id_step"]

# Form-value columns a restore copies from history; the rest stay as they are.
RESTORED_COLUMNS = [
    "input_value",
    "input_value_int",
    "input_value_numeric",
    "input_value_date",
    "input_date",
    "id_user",
    "comment_value",
    "source_value",
    "type_modification",
    "id_org",
]

FORM_VALUE_COLUMNS = [
    "id_value",
    "id_ind",
    "id_field",
    "id_step",
    *RESTORED_COLUMNS,
    "value_type",
    "id_sim",
    "input_value_plaintext",
]

FORM_HISTORY_COLUMNS = [
    "id_histo",
    "id_value",
    "id_ind",
    "id_field",
    "id_step",
    *RESTORED_COLUMNS,
    "value_type",
    "id_sim",
    "input_value_plaintext",
    "date_histo",
    "user_histo",
]

TITLE_COLUMNS = [
    "title_id",
    "id_payee",
    "personnel_number",
    "title_code",
    "effective_date",
    "end_date",
    "id_user",
    "parent_id",
    "created_date",
    "modification_date",
]

AUDIT_LOG_SCHEMA = T.StructType(
    [
        T.StructField("category", T.StringType()),
        T.StructField("process", T.StringType()),
        T.StructField("sub_process", T.StringType()),
        T.StructField("event_text", T.StringType()),
        T.StructField("error_text", T.StringType()),
        T.StructField("start_date", T.TimestampNTZType()),
        T.StructField("audit_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("error_flag", T.BooleanType()),
        T.StructField("error_line", T.IntegerType()),
    ]
)

RELEASE_LOG_SCHEMA = T.StructType(
    [
        T.StructField("script_name", T.StringType()),
        T.StructField("applied_on", T.TimestampNTZType()),
    ]
)

USER_LIST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
    ]
)

FORM_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("id_histo", T.LongType()),
        T.StructField("id_value", T.LongType()),
        T.StructField("id_ind", T.LongType()),
        T.StructField("id_field", T.LongType()),
        T.StructField("id_step", T.LongType()),
        T.StructField("input_value", T.StringType()),
        T.StructField("input_value_int", T.IntegerType()),
        T.StructField("input_value_numeric", T.DecimalType(18, 2)),
        T.StructField("input_value_date", T.DateType()),
        T.StructField("input_date", T.TimestampNTZType()),
        T.StructField("id_user", T.LongType()),
        T.StructField("comment_value", T.StringType()),
        T.StructField("source_value", T.StringType()),
        T.StructField("type_modification", T.StringType()),
        T.StructField("id_org", T.LongType()),
        T.StructField("value_type", T.IntegerType()),
        T.StructField("id_sim", T.LongType()),
        T.StructField("input_value_plaintext", T.StringType()),
        T.StructField("date_histo", T.TimestampNTZType()),
        T.StructField("user_histo", T.LongType()),
    ]
)
