"""Validate models on held-out data, and sketches and iterative algorithms against exact results."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from clinicflow.plans.billing.queries import payment_delay_quantiles_approx
from clinicflow.plans.models import (
    demand,
    late_payment,
    queries,
    return_visits,
    segments,
)
from clinicflow.plans.schedule.queries import (
    distinct_patients_approx,
    doctor_referral_rank,
)
from clinicflow.sources.exports import read_export, read_exports
from clinicflow.sources.tables import Table
from clinicflow.sources.topics import FileTopic
from clinicflow.sql_text import load_statement
from clinicflow.streaming.dashboard import (
    find_heavy_hitter_doctors,
    start_busiest_doctors,
)
from clinicflow.streaming.job import Job
from tests.awkward_rows import event
from tests.support import (
    assert_matches_sql,
    assert_results_equal,
    create_df,
    collect_sorted_rows,
    run_sql,
    supplied,
)
from tests.test_operators import solve_pagerank

parametrize_scales = pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])


@pytest.fixture(params=["supplied", "awkward"])
def data_dir(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else supplied("sf0.1")


def compute_roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    rank_sum = scores.rank()[labels].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


@parametrize_scales
def test_late_payment_model_meets_holdout_auc_and_calibration_thresholds(spark, scale):
    scored = queries.late_payment_model(spark, supplied(scale)).toArrow()
    assert_matches_sql(
        scored.drop("risk"), load_statement("late_payment_labels"), supplied(scale)
    )
    held_out = scored.to_pandas().query("data_split == 'test'")
    assert compute_roc_auc(held_out.risk, held_out.late) >= 0.62
    assert abs(held_out.risk.mean() - held_out.late.mean()) <= 0.07


def test_late_payment_risk_ignores_statuses_and_held_out_payments(
    spark, awkward_dir, tmp_path
):
    tables = ("invoices", "payments", "patients")
    invoices, payments, patients = read_exports(spark, awkward_dir, *tables)
    masked_inputs = invoices.withColumn("status", lit("?")), payments.where(
        "invoice_id NOT IN (2, 3)"
    )
    predictions = [
        late_payment.predict_late_payment_risk(
            *inputs, patients, date(2024, 4, 1), str(tmp_path)
        )
        for inputs in [(invoices, payments), masked_inputs]
    ]
    assert_results_equal(*[scored.select("id", "risk") for scored in predictions])
    assert_matches_sql(
        predictions[0].drop("risk"), load_statement("late_payment_labels"), awkward_dir
    )
    assert all(
        0 <= risk <= 1 for (risk,) in collect_sorted_rows(predictions[0].select("risk"))
    )


@parametrize_scales
def test_patient_return_model_meets_auc_threshold(spark, scale):
    scored = queries.patient_return_model(spark, supplied(scale)).toArrow()
    assert_matches_sql(
        scored.drop("chance"), load_statement("return_visit_labels"), supplied(scale)
    )
    patients = scored.to_pandas()
    assert patients.chance.between(0, 1).all()
    assert compute_roc_auc(patients.chance, patients.returned) >= 0.68


def test_return_probability_ignores_appointments_after_cutoff(
    spark, awkward_dir, tmp_path
):
    patients, appointments = read_exports(
        spark, awkward_dir, "patients", "appointments"
    )
    predictions = [
        return_visits.predict_return_probability(
            patients, visits, datetime(2024, 6, 1), str(tmp_path)
        )
        for visits in (appointments, appointments.where("slot_time < '2024-06-01'"))
    ]
    assert_results_equal(*[scored.select("id", "chance") for scored in predictions])
    assert_matches_sql(
        predictions[0].drop("chance"),
        load_statement("return_visit_labels"),
        awkward_dir,
    )


@parametrize_scales
def test_forecast_outperforms_mean_baseline(spark, scale):
    forecast = (
        queries.booking_demand_forecast(spark, supplied(scale)).toArrow().to_pandas()
    )
    hourly_df = run_sql(
        load_statement("booking_rate_anomalies"), supplied(scale)
    ).to_pandas()
    is_history = hourly_df.hour_start < forecast.hour_start.min()
    assert len(forecast) == 336 and (forecast.forecast >= 0).all()
    counts = dict(zip(hourly_df.hour_start, hourly_df.bookings))
    assert list(forecast.actual) == [
        counts.get(hour, 0) for hour in forecast.hour_start
    ]
    baseline_mse = (
        (forecast.actual - hourly_df.bookings[is_history].mean()) ** 2
    ).mean()
    assert ((forecast.actual - forecast.forecast) ** 2).mean() <= 0.7 * baseline_mse


def test_forecast_follows_weekly_seasonality_despite_spike_and_invalid_messages(spark):
    cutoff = datetime(2024, 6, 17, tzinfo=UTC)
    hours = [cutoff + timedelta(hours=hour) for hour in range(-6 * 168, 336)]
    arrivals = [
        hour for hour in hours if hour.weekday() < 5 and 8 <= hour.hour < 17
    ] * 4
    arrivals += [cutoff - timedelta(days=3, hours=14)] * 100
    records = [(hour, event()) for hour in arrivals] + [(hour, None) for hour in hours]
    messages = create_df(
        spark, [(i, *record) for i, record in enumerate(records)], "booking_messages"
    )
    for _, actual, forecast in collect_sorted_rows(
        demand.forecast_demand(messages, cutoff)
    ):
        assert forecast == pytest.approx(actual, rel=0.35)


def test_forecast_ignores_messages_after_cutoff_and_is_zero_without_history(spark):
    messages = read_export(spark, supplied("sf0.01"), "booking_messages")
    cutoff = datetime(2024, 6, 17, tzinfo=UTC)
    is_history = col("arrival_ts") < cutoff
    full_forecast, history_only_forecast, no_history_forecast = (
        demand.forecast_demand(input_df, cutoff).drop("actual")
        for input_df in (
            messages,
            messages.where(is_history),
            messages.where(~is_history),
        )
    )
    assert_results_equal(full_forecast, history_only_forecast)
    assert {forecast for _, forecast in collect_sorted_rows(no_history_forecast)} == {0}


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segmentation_converges_to_compact_clusters(spark, scale):
    segmented = queries.patient_segments(spark, supplied(scale)).toArrow()
    assert_matches_sql(
        segmented.drop("segment"), load_statement("care_use"), supplied(scale)
    )
    patients = segmented.to_pandas()
    log_features = np.log1p(
        patients[["visits", "doctor_count", "billed"]].astype(float).clip(lower=0)
    )
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = points.groupby(patients.segment).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), patients.segment]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.97
    assert assigned_distances.sum() <= 0.3 * (points**2).to_numpy().sum()


def test_fewer_distinct_patients_than_segments(spark):
    utilization = [("a", 0, 0, 0), ("b", 0, 0, -40), ("c", 3, 1, 120)]
    schema = "id string, visits int, doctor_count int, billed int"
    a, b, c = (
        row[-1]
        for row in collect_sorted_rows(
            segments.segment_patients(create_df(spark, utilization, schema))
        )
    )
    assert a == b != c


def test_distinct_patient_estimates_are_within_error_bounds(spark, data_dir):
    estimates = collect_sorted_rows(distinct_patients_approx(spark, data_dir))
    exact = collect_sorted_rows(
        run_sql(load_statement("distinct_patients_exact"), data_dir)
    )
    assert [row[:-1] for row in estimates] == [row[:-1] for row in exact]
    for (*_, estimate), (*_, exact_count) in zip(estimates, exact):
        assert estimate >= 1 and abs(estimate - exact_count) <= max(
            0.05 * exact_count, 2
        )


def test_payment_delay_quantiles_are_within_rank_error_bounds(spark, data_dir):
    payments = run_sql(load_statement("first_payments"), data_dir).to_pandas()
    delays = dict(
        list(payments.delay_hours.groupby(payments.created_at.dt.strftime("%Y-%m")))
    )
    delays["all"] = payments.delay_hours
    estimates = collect_sorted_rows(payment_delay_quantiles_approx(spark, data_dir))
    assert {row[0]: row[1] for row in estimates} == {
        p: len(hours) for p, hours in delays.items()
    }
    for period, n, *quantiles in estimates:
        sorted_delays = sorted(delays[period])
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((q - 0.005) * n))
            max_rank = min(n, math.ceil((q + 0.005) * n) + 1)
            assert (
                sorted_delays[min_rank - 1] <= estimate <= sorted_delays[max_rank - 1]
            )


def test_heavy_hitters_stay_within_error_bounds_when_summary_overflows(spark, tmp_path):
    messages = read_export(spark, supplied("sf0.01"), "booking_messages")
    messages.repartition(3, "msg_offset").write.parquet(f"{tmp_path}/topic")
    topic = FileTopic(spark, f"{tmp_path}/topic", 1)
    job = Job(spark, f"{tmp_path}/job")
    start_busiest_doctors(
        topic, f"{tmp_path}/summary", job, max_error=0.04
    ).awaitTermination()

    summary = Table(spark, f"{tmp_path}/summary")
    exact_counts = collect_sorted_rows(
        run_sql(load_statement("bookings_per_doctor"), supplied("sf0.01"))
    )
    assert summary.read().count() <= 25 < len(exact_counts)
    estimates = {
        doctor: n
        for doctor, n, _ in collect_sorted_rows(
            find_heavy_hitter_doctors(summary, min_share=0.04)
        )
    }
    assert estimates
    for doctor, count, total in exact_counts:
        if doctor in estimates:
            assert 0 <= count - estimates[doctor] <= 0.04 * total <= count
        else:
            assert count < 0.08 * total


def test_heavy_hitters_meet_default_error_bounds_at_high_cardinality(spark, tmp_path):
    exact_counts = {f"busy{n}": n for n in range(5, 120)} | {
        f"rare{n}": 1 + n % 3 for n in range(9_000)
    }
    doctors = (
        np.random.default_rng(0)
        .permutation(list(Counter(exact_counts).elements()))
        .tolist()
    )
    messages = [(n, None, event(doctorId=doctor)) for n, doctor in enumerate(doctors)]
    create_df(spark, messages, "booking_messages").repartition(3).write.parquet(
        f"{tmp_path}/topic"
    )
    topic = FileTopic(spark, f"{tmp_path}/topic", 1)
    job = Job(spark, f"{tmp_path}/job")
    start_busiest_doctors(topic, f"{tmp_path}/summary", job).awaitTermination()

    summary = Table(spark, f"{tmp_path}/summary")
    error_bound = len(doctors) / 1_000
    estimates = {
        doctor: n
        for doctor, n, _ in collect_sorted_rows(find_heavy_hitter_doctors(summary))
    }
    assert summary.read().count() <= 2_000
    assert {
        doctor for doctor, n in exact_counts.items() if n >= 2 * error_bound
    } <= estimates.keys()
    assert all(
        0 <= exact_counts[d] - n <= error_bound <= exact_counts[d]
        for d, n in estimates.items()
    )


def test_referral_rank_matches_exact_pagerank(spark, data_dir):
    ordered_visits_sql = """
        SELECT patient_id, doctor_id FROM appointments
        WHERE doctor_id <> '' AND slot_time IS NOT NULL AND patient_id IN (SELECT id FROM patients)
        ORDER BY slot_time, id
    """
    paths = defaultdict(list)
    for visit in run_sql(ordered_visits_sql, data_dir).to_pylist():
        paths[visit["patient_id"]].append(visit["doctor_id"])
    edge_weights = Counter(
        (a, b) for path in paths.values() for a, b in pairwise(path) if a != b
    )
    out_degree, in_degree = (Counter(nodes) for nodes in zip(*edge_weights.elements()))
    scores = solve_pagerank(
        sorted({doctor for path in paths.values() for doctor in path}), edge_weights
    )
    assert collect_sorted_rows(doctor_referral_rank(spark, data_dir)) == [
        (doctor, in_degree[doctor], out_degree[doctor], pytest.approx(score, rel=1e-8))
        for doctor, score in scores.items()
    ]
