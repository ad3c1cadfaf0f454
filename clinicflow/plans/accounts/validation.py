"""Required-field validation for each request type, run before any table is modified."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from clinicflow.functions import json_fields
from clinicflow.functions.text import join_matching_labels
from clinicflow.scratch import cached
from clinicflow.sources import schemas
from clinicflow.sources.tables import Table

# The body fields that each route requires.
REQUIRED_FIELDS = {
    schemas.BOOK_ROUTE: ("patientId", "doctorId", "time"),
    schemas.CREATE_PATIENT_ROUTE: ("name", "age"),
    schemas.REGISTER_ROUTE: ("email", "passwordHash"),
    schemas.LOGIN_ROUTE: ("email", "passwordHash"),
}


def validate(requests: DataFrame) -> DataFrame:
    """Validate requests, listing required fields that are missing, null or empty in ``lacking``."""
    supported_requests = requests.filter(col("route").isin(*REQUIRED_FIELDS))
    missing_fields_by_route = [
        when(
            col("route") == route,
            join_matching_labels({key: ~json_fields.has_value(key) for key in keys}),
        )
        for route, keys in REQUIRED_FIELDS.items()
    ]
    validated = json_fields.with_parsed_json_object(
        supported_requests, "request_body"
    ).select(
        *requests.columns,
        col("json").isNotNull().alias("readable"),
        coalesce(*missing_fields_by_route).alias("lacking"),
    )
    return validated.withColumn("accepted", col("lacking") == "")


def sort_requests(requests: DataFrame, accepted: Table, refused: Table) -> None:
    """Overwrite ``accepted`` with valid requests for downstream jobs, and ``refused`` with invalid ones.

    Rejected requests are stored without their bodies, since some contain password hashes.
    """
    with cached(validate(requests)) as validated:
        accepted.replace(validated.filter("accepted"))
        refused.replace(validated.filter("NOT accepted").drop("request_body"))
