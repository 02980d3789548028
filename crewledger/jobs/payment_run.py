"""Payment run screening: validate amounts, payees and bank accounts before payments are released."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, when

from crewledger.audits.people import with_missing_items
from crewledger.functions.columns import all_not_null, first_matching_label
from crewledger.functions.iban import clean_iban, iban_digits, iban_validation_status
from crewledger.functions.money import total
from crewledger.operators.joins import lookup_join
from crewledger.operators.sizing import shared
from crewledger.plans.invoices import get_current_invoices, mapped_suppliers
from crewledger.plans.lookups import INVOICE_STATUSES, codes
from crewledger.plans.scope import DEFAULT_SCOPE, Scope, get_freelancers_in_scope
from crewledger.sources.extract import Extract, Source, open_validated_extract
from crewledger.storage.scratch import materialize
from crewledger.storage.store import open_store

RELEASED = "released_payments"
RELEASED_INVOICES = "released_payment_invoices"
HELD = "held_payments"

# ERP status labels of invoices that are only awaiting payment.
PAYABLE_STATUSES = ("Approved", "Scheduled")

_PAYMENT = ["supplier_id", "currency_id"]


def payment_run_screening(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    scope: Scope = DEFAULT_SCOPE,
) -> DataFrame:
    """Net the approved, unpaid invoices per supplier and currency, and release each payment or hold it with a reason.

    A payment is released only if no amount or currency is missing, its total is positive, and its supplier maps to
    exactly one freelancer, who is in scope, is ready for payment and has a valid IBAN. The released payments, the
    invoices they settle and the held payments are published in one commit.
    """
    src = open_validated_extract(spark, source)
    store = open_store(spark, output)
    payable_codes_df = codes(src, INVOICE_STATUSES, "status_code", *PAYABLE_STATUSES)
    payable_df = shared(
        get_current_invoices(src)
        .where(col("payment_date").isNull())
        .transform(lookup_join, payable_codes_df, "status_code", "left_semi")
        .select(
            *_PAYMENT,
            "invoice_id",
            col("total_amount_incl_tax").alias("amount_gross"),
            "due_date",
        )
    )
    payments_df = payable_df.groupBy(*_PAYMENT).agg(
        count("*").alias("invoices"),
        total("amount_gross").alias("amount_gross"),
        F.min("due_date").alias("first_due_date"),
        bool_and(all_not_null("currency_id", "amount_gross")).alias("is_complete"),
    )
    hold_reasons = {
        "no_payee": col("payees").isNull(),
        "several_payees": col("payees") > 1,
        "out_of_scope": col("missing_count").isNull(),
        "not_ready": col("missing_count") > 0,
        "bad_iban": col("iban_verdict") != "valid",
        "incomplete": ~col("is_complete"),
        "nothing_owed": col("amount_gross") <= 0,
    }
    screened_df = materialize(
        lookup_join(
            payments_df,
            _payees(src, scope),
            "supplier_id",
            hot=src.hot_keys("erp_invoices", "supplier_id"),
        )
        .withColumn("decision", first_matching_label(hold_reasons, "release"))
        .select(
            *payments_df.drop("is_complete").columns,
            "freelancer_id",
            "iban",
            "decision",
        )
    )
    released_df = screened_df.where(col("decision") == "release")
    store.notes[RELEASED] = {
        "released": store.replace(RELEASED, released_df),
        "invoices": store.replace(
            RELEASED_INVOICES,
            lookup_join(payable_df, released_df, _PAYMENT, "left_semi"),
        ),
        "held": store.replace(HELD, screened_df.where(col("decision") != "release")),
    }
    store.commit()
    return store.read(RELEASED).union(store.read(HELD))


def _payees(src: Extract, scope: Scope) -> DataFrame:
    """Return each mapped supplier with its ``payees`` count, plus the payee's details if there is exactly one."""
    freelancers_df = (
        with_missing_items(
            src, get_freelancers_in_scope(src, scope).select("freelancer_id")
        )
        .withColumn("clean", clean_iban("iban"))
        .withColumn("digits", iban_digits("clean"))
        .select(
            "freelancer_id",
            "iban",
            "missing_count",
            iban_validation_status("clean", "digits").alias("iban_verdict"),
        )
    )
    single_payee_aggs = [
        when(count("*") == 1, F.max(name)).alias(name)
        for name in freelancers_df.columns
    ]
    return (
        mapped_suppliers(src)
        .join(freelancers_df, "freelancer_id", "left")
        .groupBy(col("mapped_supplier_id").alias("supplier_id"))
        .agg(count("*").alias("payees"), *single_payee_aggs)
    )
