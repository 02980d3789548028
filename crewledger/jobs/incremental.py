"""Incremental refresh of the published reconciliation."""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crewledger.functions.dates import timestamp_literal
from crewledger.jobs.publish import RECONCILIATION
from crewledger.operators.grain import find_changed_keys
from crewledger.operators.incremental import filter_by_batch_keys
from crewledger.operators.joins import lookup_join
from crewledger.operators.ranking import sort_globally
from crewledger.operators.sizing import shared
from crewledger.plans.invoices import (
    MATCH_KEY,
    get_matchable_erp_rows,
    with_mapped_supplier,
)
from crewledger.plans.portal import get_log_rows
from crewledger.plans.reconciliation import (
    DEFAULT_PERIOD_CLOSE,
    EVENT_TIME_COLUMNS,
    build_reconciliation_rows,
    with_erp_records,
)
from crewledger.sources.extract import Extract, Source, open_validated_extract
from crewledger.storage.scratch import materialize
from crewledger.storage.store import Store, open_store

CHANGES = "reconciliation_changes"

_KEY = "portal_invoice_id"


def apply_incremental_update(store: Store, src: Extract, batch: Extract) -> DataFrame:
    """Update the stored reconciliation to reflect ``src``, where ``batch`` holds the new rows of ``src``.

    Only invoices that the batch can affect are recomputed, and only those that changed are written. The full
    tables are only filtered by the batch keys, and are not shuffled as long as Spark can broadcast those keys.
    Returns the changed invoices, which are published in the same commit. Rerunning the same batch returns no
    changes.
    """
    invoices_df = materialize(_get_affected_invoices(src, batch))
    supplier_syncs_df = filter_by_batch_keys(
        get_log_rows(src, "erp_supplier"), invoices_df, "freelancer_id"
    )
    affected_src = src.with_tables(
        portal_invoices=invoices_df, portal_log=supplier_syncs_df
    )
    mapped_df = shared(with_mapped_supplier(affected_src, invoices_df))
    erp_history_df = filter_by_batch_keys(
        get_matchable_erp_rows(src["erp_invoices"]), mapped_df, MATCH_KEY
    )
    after_df = materialize(
        with_erp_records(
            affected_src.with_tables(erp_invoices=erp_history_df), mapped_df
        )
    )
    before_df = filter_by_batch_keys(store.read(RECONCILIATION), invoices_df, _KEY)
    store.replace(CHANGES, find_changed_keys(before_df, after_df, _KEY))
    changes_df = store.read(CHANGES)
    store.upsert(
        RECONCILIATION,
        lookup_join(after_df, changes_df, _KEY, "left_semi"),
        _KEY,
        replaced=changes_df,
    )
    store.notes.pop(RECONCILIATION, None)
    store.commit()
    return changes_df


def reconciliation_incremental_refresh(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    since: str | date = DEFAULT_PERIOD_CLOSE,
) -> DataFrame:
    """Apply portal, supplier and ERP rows dated on or after ``since`` to the reconciliation, and return the changes.

    If ``output`` has no reconciliation yet, a baseline is first published from the earlier and undated rows.
    Filtering by date scans each table's event time column, because Spark cannot skip files on timestamps without a
    time zone. If the new rows arrive as separate files, pass them to ``apply_incremental_update`` instead.
    """
    src = open_validated_extract(spark, source)
    store = open_store(spark, output)
    is_new = {
        name: col(time_col) >= timestamp_literal(since)
        for name, time_col in EVENT_TIME_COLUMNS.items()
    }
    if RECONCILIATION not in store:
        baseline_tables = {
            name: src[name].where(col(time_col).isNull() | ~is_new[name])
            for name, time_col in EVENT_TIME_COLUMNS.items()
        }
        store.replace(
            RECONCILIATION,
            sort_globally(
                build_reconciliation_rows(src.with_tables(**baseline_tables)), _KEY
            ),
        )
        store.commit()
    return apply_incremental_update(
        store,
        src,
        src.with_tables(
            **{name: src[name].where(is_new[name]) for name in EVENT_TIME_COLUMNS}
        ),
    )


def _get_affected_invoices(src: Extract, batch: Extract) -> DataFrame:
    """Return portal invoices that are new, whose freelancer has a new supplier row, or that may match a new ERP row."""
    portal_df = src["portal_invoices"].select(
        _KEY, "freelancer_id", "erp_invoice_number"
    )
    new_erp_df = get_matchable_erp_rows(batch["erp_invoices"]).withColumnRenamed(
        "supplier_id", "erp_supplier_id"
    )
    supplier_syncs_df = get_log_rows(src, "erp_supplier").select(
        "freelancer_id", "erp_supplier_id"
    )
    affected_freelancers_df = filter_by_batch_keys(
        supplier_syncs_df, new_erp_df, "erp_supplier_id"
    )
    affected_dfs = [
        batch["portal_invoices"],
        filter_by_batch_keys(
            portal_df, get_log_rows(batch, "erp_supplier"), "freelancer_id"
        ),
        filter_by_batch_keys(
            filter_by_batch_keys(portal_df, new_erp_df, "erp_invoice_number"),
            affected_freelancers_df,
            "freelancer_id",
        ),
    ]
    return filter_by_batch_keys(
        src["portal_invoices"],
        reduce(DataFrame.union, [df.select(_KEY) for df in affected_dfs]),
        _KEY,
    )
