"""Tests for the two invoice models: accuracy on held-out invoices and absence of temporal data leakage."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

import pytest

from crewledger import Extract, Store
from crewledger.models import predictions
from crewledger.models.receipts import (
    DEFAULT_CUTOFF,
    ReceiptModel,
    split_receipts_at_cutoff,
)
from tests.messy import generate_messy_tables
from tests.support import (
    assert_same_rows,
    run_reference_sql,
    with_sequential_ids,
    rows_of,
    get_sample_data_path,
)

MODELS = [predictions.invoice_rejection_risk, predictions.payment_time_prediction]


def test_risk_scores_are_calibrated_meet_auc_threshold_and_match_saved_model(
    spark, output
):
    source_dir = get_sample_data_path("sf0.1")
    result_df = predictions.invoice_rejection_risk(spark, source_dir, output)
    scores = result_df.toPandas()
    positives = scores.rejected.sum()
    negatives = (1 - scores.rejected).sum()
    auc = (
        (
            scores.risk.rank()[scores.rejected == 1].sum()
            - positives * (positives + 1) / 2
        )
        / positives
        / negatives
    )

    assert auc >= 0.64
    assert scores.risk.mean() == pytest.approx(scores.rejected.mean(), abs=0.04)
    store = Store(spark, output)
    assert store.notes[predictions.REJECTION_RISKS]["area_under_roc"] == pytest.approx(
        auc, abs=1e-3
    )

    _, holdout_df = split_receipts_at_cutoff(Extract(spark, source_dir), DEFAULT_CUTOFF)
    rescored_df = ReceiptModel(store, predictions.REJECTION_MODEL).apply(holdout_df)
    assert_same_rows(
        rescored_df.selectExpr("invoice_id", "prediction AS risk", "rejected"),
        result_df,
    )


def test_payment_time_predictions_beat_historical_median_baseline(spark, output):
    source_dir = get_sample_data_path("sf0.1")
    paid = (
        predictions.payment_time_prediction(spark, source_dir, output)
        .toPandas()
        .dropna()
    )
    ((median,),) = rows_of(run_reference_sql("past_median_days", source_dir))
    mae = (paid.predicted_days - paid.actual_days).abs().mean()
    baseline_mae = (paid.actual_days - median).abs().mean()

    assert mae <= 0.8 * baseline_mae
    metrics = Store(spark, output).notes[predictions.PAYMENT_TIMES]
    assert metrics == pytest.approx(
        {"paid_invoices": len(paid), "mean_error": mae, "baseline_error": baseline_mae}
    )


@pytest.mark.parametrize("model", MODELS)
def test_messy_invoices_are_scored_without_leakage_from_later_versions(
    spark, source, model
):
    versions = generate_messy_tables(seed=5)["erp_invoices"]
    overrides = {
        "valid_from": datetime(2027, 1, 1),
        "payment_date": datetime(2020, 1, 1),
        "rejection_reason": "Late",
    }
    later_versions = [
        row | overrides | {"history_key": -1 - row["history_key"]}
        for row in versions
        if row["valid_from"]
    ]
    source_dir = source(erp_invoices=versions)
    result_df = model(spark, source_dir)
    _, score_col, label_col = result_df.columns

    expected_labels = run_reference_sql("new_invoice_outcomes", source_dir)
    assert rows_of(result_df, "invoice_id", label_col) == rows_of(
        expected_labels, "invoice_id", label_col
    )
    assert all(
        math.isfinite(value) and value >= 0
        for (value,) in rows_of(result_df, score_col)
    )
    assert_same_rows(
        model(spark, source(erp_invoices=versions + later_versions)).drop(label_col),
        result_df.drop(label_col),
    )


@pytest.mark.parametrize("model", MODELS)
def test_invoice_with_null_features_is_scored_without_training_data(
    spark, source, model
):
    source_dir = source(
        erp_invoices=with_sequential_ids(
            "history_key", {"invoice_id": 1, "valid_from": "2025-01-01"}
        )
    )
    ((invoice_id, score, _),) = rows_of(model(spark, source_dir))
    assert invoice_id == 1 and 0 <= score <= 1


def test_learns_per_supplier_delay_with_single_currency(spark, source):
    def make_invoice(invoice_id, supplier_id, received_date):
        payment_date = received_date + timedelta(
            days=30 + 2 * supplier_id + invoice_id % 3
        )
        dates = {
            "received_date": received_date,
            "valid_from": received_date,
            "due_date": received_date + timedelta(days=30),
        }
        return {
            "invoice_id": invoice_id,
            "supplier_id": supplier_id,
            "currency_id": "EUR",
            "payment_date": payment_date,
            **dates,
        }

    train_rows = [
        make_invoice(invoice_id, invoice_id % 10, datetime(2024, 1, 1))
        for invoice_id in range(1000)
    ]
    holdout_rows = [
        make_invoice(1000 + supplier_id, supplier_id, datetime(2025, 6, 1))
        for supplier_id in range(10)
    ]
    result_df = predictions.payment_time_prediction(
        spark,
        source(
            erp_invoices=with_sequential_ids("history_key", *train_rows, *holdout_rows)
        ),
    )
    assert [days for _, days, _ in rows_of(result_df)] == pytest.approx(
        range(31, 51, 2), abs=1
    )
