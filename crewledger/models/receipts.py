"""Invoice features available at ERP receipt time, and the models trained on them.

Models train only on rows dated before a cutoff. Each is saved as three artifacts that must be used together:
supplier and currency target encodings, global baseline statistics, and a fitted MLlib model.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from uuid import uuid4

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    log,
    percentile_approx,
    pmod,
    struct,
    when,
)

from crewledger.functions.columns import all_not_null, clamp, flag, zero_if_null
from crewledger.functions.dates import days_between, timestamp_literal
from crewledger.operators.joins import lookup_join
from crewledger.operators.skew import HotKeys
from crewledger.plans.invoices import VERSION_ORDER
from crewledger.session import run_concurrently
from crewledger.sources.extract import Extract
from crewledger.storage.scratch import materialize, materialize_split
from crewledger.storage.store import Store

DEFAULT_CUTOFF = "2025-01-01"

# Supported labels and the distribution family assumed for each.
GLM_FAMILIES = {"rejected": "binomial", "delay": "gaussian"}

# Target-encoded columns and their smoothing pseudo-counts, which shrink rare categories toward the baseline.
TOP_CATEGORY_LIMITS = {"supplier_id": 5, "currency_id": 20}

# Training uses out-of-fold target encodings to prevent label leakage.
NUM_FOLDS = 5

# Clipping bounds so mistyped amounts or due dates cannot dominate: a factor of e ** 4, and days from the median term.
MAX_SIZE, MAX_TERM_DEVIATION = 4.0, 120.0


def split_receipts_at_cutoff(
    src: Extract, cutoff: str | date
) -> tuple[DataFrame, DataFrame]:
    """Return the first version of each invoice, split into those before the cutoff and those on or after it.

    For historical invoices, the outcomes ``rejected`` and ``actual_days`` use only data known at the cutoff. For
    later invoices, the outcomes are for model evaluation and are never used as features.
    """
    is_before_cutoff = col("valid_from") < timestamp_literal(cutoff)
    is_rejection = all_not_null("rejection_reason")
    receipt_columns = (
        "supplier_id",
        "currency_id",
        "total_amount_excl_tax",
        "received_date",
        "due_date",
    )

    def get_outcome(name: str) -> Column:
        return when(is_before_cutoff, col(f"{name}_by_cutoff")).otherwise(col(name))

    receipts = (
        src["erp_invoices"]
        .where(col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(
            F.min(
                when(
                    col("valid_from").isNotNull(),
                    struct(*VERSION_ORDER, *receipt_columns),
                )
            ).alias("first"),
            F.max(flag(is_rejection)).alias("rejected"),
            F.max(flag(is_before_cutoff & is_rejection)).alias("rejected_by_cutoff"),
            F.min("payment_date").alias("paid"),
            F.min(when(is_before_cutoff, col("payment_date"))).alias("paid_by_cutoff"),
        )
        .where(col("first").isNotNull())
        .select("*", "first.*")
        .select(
            "invoice_id",
            *TOP_CATEGORY_LIMITS,
            is_before_cutoff.alias("is_past"),
            log(F.abs("total_amount_excl_tax").cast("double")).alias("log_amount"),
            days_between("received_date", "due_date").alias("term"),
            get_outcome("rejected").alias("rejected"),
            days_between("received_date", get_outcome("paid")).alias("actual_days"),
        )
    )
    return materialize_split(receipts, "is_past")


@dataclass(frozen=True)
class ReceiptModel:
    """A generalized linear model over invoice receipts, persisted in ``store`` under ``name``."""

    store: Store
    name: str

    @property
    def norms(self) -> dict[str, float]:
        return self.store.notes[self.name]["norms"]

    def train(self, history: DataFrame, label: str) -> None:
        """Fit the model for ``label`` (``rejected`` or ``delay``) on historical receipts and save its artifacts."""
        model_dir = f"{self.name}/{uuid4().hex}"
        self.store.notes[self.name] = {
            "folder": model_dir,
            "norms": _compute_baseline_stats(history),
        }
        run_concurrently(
            self.store.spark,
            lambda key: self._save_track_records(history, key),
            TOP_CATEGORY_LIMITS,
        )
        df, features = self._features(history, without_fold=_fold_id())
        # Materialize the input, or MLlib would recompute the joins on every uncached pass.
        examples = materialize(
            df.where(col(label).isNotNull()).select(
                label, array(*features).alias("features")
            )
        )
        # Two baseline rows, labelled 0 and 1, keep the fit defined when the history is empty or has a single class.
        prior = self.store.spark.range(2, numPartitions=1).withColumn(
            "features", lit([0.0] * len(features))
        )
        training_data = examples.union(prior).withColumn(
            "features", array_to_vector("features")
        )
        # With so few features, iteratively reweighted least squares needs a third of the passes of a gradient method.
        regression = GeneralizedLinearRegression(
            labelCol=label, family=GLM_FAMILIES[label], regParam=1e-4, tol=1e-3
        )
        regression.fit(training_data).save(f"{self.store.root}/{model_dir}")

    def apply(self, receipts: DataFrame) -> DataFrame:
        """Load the saved model and add a ``prediction`` column to receipts not seen during training."""
        model = GeneralizedLinearRegressionModel.load(
            f"{self.store.root}/{self.store.notes[self.name]['folder']}"
        )
        df, features = self._features(receipts, without_fold=NUM_FOLDS)
        return model.transform(
            df.withColumn("features", array_to_vector(array(*features)))
        )

    def _save_track_records(self, history: DataFrame, key: str) -> None:
        """Save target encodings per key: smoothed deviations from the baseline rejection rate and payment delay.

        Each encoding is an array where element i excludes fold i and the last element uses all folds.
        """

        def encode_target(target: str) -> Column:
            residuals = [
                when(col("fold") != fold, col(target) - self.norms[target])
                for fold in range(NUM_FOLDS + 1)
            ]
            return array(
                *[
                    F.sum(value) / (count(value) + TOP_CATEGORY_LIMITS[key])
                    for value in residuals
                ]
            )

        encoding = struct(
            *[encode_target(target).alias(target) for target in GLM_FAMILIES],
            avg("log_amount").alias("size"),
        )
        encodings = (
            self._with_delay(history)
            .withColumn("fold", _fold_id())
            .groupBy(key)
            .agg(encoding.alias(f"{key}_record"))
        )
        self.store.replace(f"{self.name}_by_{key}", encodings)

    def _with_delay(self, receipts: DataFrame) -> DataFrame:
        """Impute a missing ``term`` and add ``delay``, the days to payment beyond the term, with outliers clipped."""
        df = receipts.withColumn("term", coalesce("term", lit(self.norms["term"])))
        delay = clamp(
            col("actual_days") - col("term"),
            self.norms["least_delay"],
            self.norms["most_delay"],
        )
        return df.withColumn("delay", delay)

    def _features(
        self, receipts: DataFrame, without_fold: Column | int
    ) -> tuple[DataFrame, list[Column]]:
        """Return receipts joined to their target encodings, and centred feature expressions with nulls set to 0."""
        df = self._with_delay(receipts)
        baselines = self.norms
        features = [
            clamp(
                col("log_amount") - col("currency_id_record.size"), -MAX_SIZE, MAX_SIZE
            ),
            clamp(
                col("term") - baselines["term"], -MAX_TERM_DEVIATION, MAX_TERM_DEVIATION
            ),
        ]
        for key in TOP_CATEGORY_LIMITS:
            df = lookup_join(
                df,
                self.store.read(f"{self.name}_by_{key}"),
                key,
                hot=HotKeys(receipts, key),
            )
            features += [
                col(f"{key}_record")[target][without_fold] for target in GLM_FAMILIES
            ]
        return df, [zero_if_null(feature).cast("double") for feature in features]


def _fold_id() -> Column:
    return pmod(F.hash("invoice_id"), lit(NUM_FOLDS))


def _compute_baseline_stats(history: DataFrame) -> dict[str, float]:
    """Compute the rejection rate, the median term and delay, and Tukey's fences for delay outliers."""
    quartiles = percentile_approx(col("actual_days") - col("term"), [0.25, 0.5, 0.75])
    q1, median, q3 = (quartiles[i] for i in range(3))
    baselines = history.agg(
        avg("rejected").alias("rejected"),
        percentile_approx("term", 0.5).alias("term"),
        median.alias("delay"),
        (q1 - 1.5 * (q3 - q1)).alias("least_delay"),
        (q3 + 1.5 * (q3 - q1)).alias("most_delay"),
    ).first()
    return {name: float(value or 0) for name, value in baselines.asDict().items()}
