"""Schema definitions for all inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

MESSAGES = "msg_offset bigint, arrival_ts timestamp, payload string"
DELIVERIES = f"writer string, sequence_no bigint, delivery_no bigint, {MESSAGES}"
APPOINTMENTS = "id bigint, patient_id string, doctor_id string, slot_time timestamp_ntz"
INVOICES = (
    "id bigint, appointment_id string, amount decimal(10,2), status string, pdf_url string, "
    "patient_id string, created_at timestamp"
)
PAYMENTS = "invoice_id bigint, paid_at timestamp"
PATIENTS = "id string, doc string"
USER_ACCOUNTS = "id bigint, email string, password_hash string"
API_REQUESTS = "seq bigint, received_at timestamp, route string, path_id string, request_body string"
RENDER_REPLIES = (
    "reply_id bigint, msg_offset bigint, replied_at timestamp, reply string"
)
LOG_LINES = "pod_uid string, container string, line_no bigint, ingested_at timestamp, raw_line string"
PODS = "pod_uid string, container string, pod_namespace string, pod string, node string, app string"
LAB_UPLOADS = "object_key string, uploaded_at timestamp, file_bytes binary"
INVOICE_DOCUMENTS = "upload_id bigint, object_key string, file_bytes binary"

TABLE_SCHEMAS = {
    "api_requests": API_REQUESTS,
    "appointments": APPOINTMENTS,
    "booking_messages": MESSAGES,
    "invoice_documents": INVOICE_DOCUMENTS,
    "invoices": INVOICES,
    "lab_uploads": LAB_UPLOADS,
    "log_lines": LOG_LINES,
    "metric_messages": MESSAGES,
    "patients": PATIENTS,
    "payments": PAYMENTS,
    "pods": PODS,
    "render_replies": RENDER_REPLIES,
    "user_accounts": USER_ACCOUNTS,
}

# Length limits for the services' text columns (id, email, hash) and for status values.
MAX_TEXT_LENGTH = 255
MAX_STATUS_LENGTH = 50

# The values of api_requests.route.
BOOK_ROUTE = "POST /appointments"
CREATE_PATIENT_ROUTE = "POST /patients"
REPLACE_PATIENT_ROUTE = "PATCH /patients/:id"
READ_PATIENT_ROUTE = "GET /patients/:id"
REGISTER_ROUTE = "POST /register"
LOGIN_ROUTE = "POST /login"


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a source or has a different data type."""


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return a DataFrame that the optimizer knows is empty, so it can eliminate joins with it."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in to_struct_type(schema)
    ]
    return spark.range(1).select(*null_columns).limit(0)


def validate_schema(df: DataFrame, table: str) -> DataFrame:
    """Validate ``df`` against the column names and types declared for ``table`` and return it."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, "
        f"expected {field.dataType.simpleString()}"
        for field in to_struct_type(TABLE_SCHEMAS[table])
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")
    return df
