"""Registration and login. Emails are matched exactly, and results never include password hashes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, length, lit, when

from clinicflow.functions import json_fields
from clinicflow.functions.text import first_matching_label, normalize_text, is_non_empty
from clinicflow.operators import serials
from clinicflow.operators.joins import lookup_join
from clinicflow.scratch import cached, stage
from clinicflow.sources import schemas
from clinicflow.sources.tables import WriteToken, Table

_WRITER_ID = "registration"


def _parse_credentials(requests: DataFrame, route: str) -> DataFrame:
    parsed = json_fields.with_parsed_json_object(
        requests.filter(col("route") == route), "request_body"
    )
    return parsed.select(
        "seq",
        col("json").isNotNull().alias("readable"),
        json_fields.text("email").alias("email"),
        json_fields.text("passwordHash").alias("password_hash"),
    )


def _rejection_conditions() -> dict[str, Column]:
    return {
        "bad_body": ~col("readable"),
        "missing_field": ~(is_non_empty("email") & is_non_empty("password_hash")),
    }


def register(accounts: Table, requests: DataFrame, refused: Table) -> DataFrame:
    """Create an account, with a sequential id, for the first valid request per unregistered email.

    Processes only requests after the last processed ``seq`` and returns their outcomes.
    """
    accounts.ensure(schemas.USER_ACCOUNTS)
    pending = accounts.unseen(requests, _WRITER_ID, "seq")
    is_registered = col("outcome") == "registered"
    last_id = serials.last_id(accounts)
    with (
        cached(_parse_credentials(pending, schemas.REGISTER_ROUTE)) as credentials,
        cached(_with_registration_outcome(credentials, accounts.read())) as validated,
        cached(
            serials.assign_sequential_ids(
                validated, "id", "seq", last_id, is_registered
            )
        ) as with_ids,
    ):
        outcomes = stage(
            with_ids.selectExpr("seq", "email", "outcome", "id AS user_id")
        )
        last_seq, max_id = outcomes.agg(F.max("seq"), F.max("user_id")).first()
        if last_seq is not None:
            write_token = WriteToken(_WRITER_ID, last_seq)
            rejected = refused.unseen(outcomes, _WRITER_ID, "seq").filter(
                ~is_registered
            )
            refused.append(rejected.drop("user_id"), write_token)
            new_accounts = with_ids.filter(is_registered).drop("seq", "outcome")
            accounts.append(new_accounts, write_token, last_id=max_id or last_id)
    return outcomes


def _with_registration_outcome(
    credentials: DataFrame, accounts: DataFrame
) -> DataFrame:
    max_length = greatest(length("email"), length("password_hash"))
    rejection_conditions = {
        **_rejection_conditions(),
        "too_long": max_length > schemas.MAX_TEXT_LENGTH,
    }
    validated = credentials.withColumn(
        "flaw", first_matching_label(rejection_conditions)
    )
    new_registrations = (
        validated.filter("flaw IS NULL")
        .groupBy("email")
        .agg(F.min("seq").alias("seq"))
        .join(accounts.select("email").distinct(), "email", "left_anti")
        .select("seq", lit("registered").alias("success"))
    )
    outcome = coalesce("flaw", "success", lit("email_taken")).alias("outcome")
    return validated.join(new_registrations, "seq", "left").select(
        "seq", "email", "password_hash", outcome
    )


def match_logins(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Match each login request to an account by email. Passwords are not verified here."""
    logins = _parse_credentials(requests, schemas.LOGIN_ROUTE).select(
        "seq", "email", first_matching_label(_rejection_conditions()).alias("flaw")
    )
    account_ids = accounts.groupBy("email").agg(F.min("id").alias("id"))
    outcome = coalesce("flaw", when(col("id").isNull(), "unknown").otherwise("found"))
    return lookup_join(logins, account_ids, ["email"], spread_by=["seq"]).select(
        "seq",
        "email",
        outcome.alias("outcome"),
        when(col("flaw").isNull(), col("id")).alias("user_id"),
    )


def find_email_collisions(accounts: DataFrame) -> DataFrame:
    """Return accounts with duplicate emails, ignoring case and surrounding whitespace."""
    emails = accounts.select(
        "id", "email", normalize_text("email").alias("folded_email")
    ).filter(is_non_empty("folded_email"))
    duplicate_emails = (
        emails.groupBy("folded_email")
        .agg(F.min("id").alias("first_id"), count("*").alias("account_count"))
        .filter("account_count > 1")
    )
    return lookup_join(
        emails, duplicate_emails, ["folded_email"], spread_by=["id"], how="inner"
    ).select("id", "email", "folded_email", "first_id", "account_count")
