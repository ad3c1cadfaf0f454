from __future__ import annotations

import inspect

import pytest

from clinicflow import cli
from clinicflow.sources.tables import Table
from clinicflow.sql_text import load_statement
from tests.support import assert_matches_sql


@pytest.mark.parametrize("name", cli.JOBS)
def test_job_options_match_function_signature(name):
    job_func, options = cli.JOBS[name]
    signature = inspect.signature(job_func)
    signature.bind(
        **options, **({"spark": None} if "spark" in signature.parameters else {})
    )


def test_list_command_prints_query_descriptions(capsys):
    cli.main(["list"])
    assert "The paid, pending and overdue totals." in capsys.readouterr().out


def test_query_command_writes_result(spark, awkward_dir, tmp_path):
    cli.main(f"query billing_totals --data {awkward_dir} --out {tmp_path}/out".split())
    result_df = spark.read.parquet(f"{tmp_path}/out")
    assert_matches_sql(result_df, load_statement("billing_totals"), awkward_dir)


def test_invoice_and_pay_commands_update_imported_table(spark, awkward_dir, tmp_path):
    invoices_path = f"{tmp_path}/invoices"
    for command in (
        f"adopt --table {invoices_path} --parquet {awkward_dir}/invoices.parquet",
        f"invoice --bookings {awkward_dir}/booking_messages.parquet --invoices {invoices_path} "
        f"--job {tmp_path}/job --store {tmp_path}/documents --base-url https://files.example",
        f"pay --invoices {invoices_path} --payments {awkward_dir}/payments.parquet",
    ):
        cli.main(command.split())
    invoices_by_id = {
        row.id: row for row in Table(spark, invoices_path).read().collect()
    }
    assert invoices_by_id[2].status == "PAID"
    assert invoices_by_id[41].pdf_url == "https://files.example/invoices/invoice_2.pdf"
