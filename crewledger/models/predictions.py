"""Predict rejection risk and time to payment for newly received invoices."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit

from crewledger.functions.columns import zero_if_null, safe_divide
from crewledger.models.receipts import (
    DEFAULT_CUTOFF,
    ReceiptModel,
    split_receipts_at_cutoff,
)
from crewledger.operators.ordered import (
    describe_values,
    build_ordered_groups,
    running_sum,
)
from crewledger.sources.extract import Source, open_validated_extract
from crewledger.storage.store import Store, open_store

log = logging.getLogger(__name__)

REJECTION_MODEL = "rejection_model"
REJECTION_RISKS = "invoice_rejection_risk"
PAYMENT_TIME_MODEL = "payment_time_model"
PAYMENT_TIMES = "payment_time_prediction"


def invoice_rejection_risk(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str | date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the rejection probability and actual outcome of each invoice first seen on or after ``cutoff``.

    The model is a logistic regression on the amount relative to its currency's norm, the payment term, and historical
    invoice outcomes for the supplier and currency. The model, scores and evaluation metrics are published together.
    """
    store = open_store(spark, output)
    train_df, test_df = split_receipts_at_cutoff(
        open_validated_extract(spark, source), cutoff
    )
    model = ReceiptModel(store, REJECTION_MODEL)
    model.train(train_df, "rejected")
    store.replace(
        REJECTION_RISKS,
        model.apply(test_df).select(
            "invoice_id", col("prediction").alias("risk"), "rejected"
        ),
    )
    return _publish(
        store, REJECTION_RISKS, evaluate_risk_scores(store.read(REJECTION_RISKS))
    )


def evaluate_risk_scores(scores: DataFrame) -> DataFrame:
    """Return one row with calibration metrics and ROC AUC. Scores are rounded to four decimal places for the AUC."""
    is_rejected = col("rejected") == 1
    score_bins = scores.groupBy(
        lit(True).alias("all"), F.round("risk", 4).alias("level")
    ).agg(
        F.sum("risk").alias("risks"),
        count_if(is_rejected).alias("rejections"),
        count_if(~is_rejected).alias("others"),
    )
    ranked = (
        build_ordered_groups(score_bins, "all", "level")
        .scan(others_so_far=running_sum("others"))
        .rows()
    )
    concordant_pairs = F.sum(
        col("rejections") * (col("others_so_far") - col("others") / 2)
    )
    invoice_count = zero_if_null(F.sum("rejections") + F.sum("others"))
    return ranked.agg(
        invoice_count.alias("invoices"),
        safe_divide(F.sum("risks"), invoice_count).alias("mean_risk"),
        safe_divide(F.sum("rejections"), invoice_count).alias("rejected_share"),
        safe_divide(
            concordant_pairs, F.sum("rejections").cast("double") * F.sum("others")
        ).alias("area_under_roc"),
    )


def payment_time_prediction(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    cutoff: str | date = DEFAULT_CUTOFF,
) -> DataFrame:
    """Return the predicted and actual days from receipt to payment for each invoice first seen on or after ``cutoff``.

    The prediction is the invoice's payment term plus a delay estimated by ridge regression. The published metrics
    compare its mean absolute error with a baseline that always predicts the training median.
    """
    store = open_store(spark, output)
    train_df, test_df = split_receipts_at_cutoff(
        open_validated_extract(spark, source), cutoff
    )
    model = ReceiptModel(store, PAYMENT_TIME_MODEL)
    model.train(train_df, "delay")
    days = greatest(col("term") + col("prediction"), lit(0.0))
    store.replace(
        PAYMENT_TIMES,
        model.apply(test_df).select(
            "invoice_id", days.alias("predicted_days"), "actual_days"
        ),
    )
    return _publish(
        store, PAYMENT_TIMES, evaluate_predictions(store.read(PAYMENT_TIMES), train_df)
    )


def evaluate_predictions(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error on paid invoices for the model and a training-median baseline."""
    train_stats = describe_values(
        train_df.withColumn("all", lit(True)), "all", "actual_days"
    )
    train_median = lit(train_stats.agg(F.max("median")).first()[0]).cast("double")
    return predictions.agg(
        count("actual_days").alias("paid_invoices"),
        avg(F.abs(col("predicted_days") - col("actual_days"))).alias("mean_error"),
        avg(F.abs(train_median - col("actual_days"))).alias("baseline_error"),
    )


def _publish(store: Store, name: str, metrics: DataFrame) -> DataFrame:
    store.notes[name] = metrics.first().asDict()
    store.commit()
    log.info("%s: %s", name, store.notes[name])
    return store.read(name)
