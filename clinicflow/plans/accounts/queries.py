"""Run the account jobs and request validation on a directory of exported tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.plans.accounts import users, validation
from clinicflow.plans.workbench import create_scratch_table, create_table_from_export
from clinicflow.sources.exports import read_export, read_exports


def register_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create accounts for pending registrations and return one row per request with its outcome."""
    return users.register(
        create_table_from_export(spark, data_dir, "user_accounts"),
        read_export(spark, data_dir, "api_requests"),
        create_scratch_table(spark, "refused"),
    )


def login_account_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matching account, if any, for each login request."""
    return users.match_logins(
        *read_exports(spark, data_dir, "api_requests", "user_accounts")
    )


def account_email_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts with duplicate emails, ignoring case and surrounding whitespace."""
    return users.find_email_collisions(read_export(spark, data_dir, "user_accounts"))


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate requests and return accepted and rejected rows with any missing required fields."""
    accepted = create_scratch_table(spark, "accepted")
    rejected = create_scratch_table(spark, "refused")
    validation.sort_requests(
        read_export(spark, data_dir, "api_requests"), accepted, rejected
    )
    result_cols = ("seq", "route", "readable", "lacking", "accepted")
    return (
        accepted.read().select(*result_cols).union(rejected.read().select(*result_cols))
    )
