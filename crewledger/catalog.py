"""Registry of jobs by name. Each job takes a SparkSession and a source, and returns a DataFrame."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from crewledger.audits import (
    amounts,
    banking,
    changes,
    collation,
    controls,
    duplicates,
    grain,
    integrity,
    matching,
    people,
    selection,
    suppliers,
)
from crewledger.jobs import (
    claims,
    clearing,
    history,
    incremental,
    landing,
    payment_run,
    publish,
    source_load,
    star_schema,
    validation,
    valuation,
)
from crewledger.models import forecast, linkage, predictions, segments
from crewledger.networks import approvers, identities
from crewledger.plans import portal, reconciliation, records, scope
from crewledger.reports import activity, estimates, payables, statuses, workforce
from crewledger.streaming import erp as erp_streams
from crewledger.streaming import matching as matching_streams
from crewledger.streaming import portal as portal_streams

Job = Callable[..., DataFrame]

_JOBS: tuple[Job, ...] = (
    # Published and maintained tables
    publish.freelancer_master,
    publish.profile_features,
    publish.invoice_reconciliation,
    publish.enriched_master,
    publish.full_refresh,
    history.erp_history_merge,
    history.profile_history_merge,
    incremental.reconciliation_incremental_refresh,
    landing.load_erp_export,
    source_load.load_source_tables,
    validation.portal_invoice_validation,
    claims.claimed_amount_reconciliation,
    clearing.one_to_one_invoice_clearing,
    valuation.euro_spend_valuation,
    payment_run.payment_run_screening,
    star_schema.reporting_star_schema,
    # Intermediate datasets and variants of the tables above
    portal.portal_presence_flags,
    portal.supplier_mapping,
    portal.compliance_document_flags,
    reconciliation.invoice_reconciliation_collated,
    reconciliation.invoice_reconciliation_as_of,
    records.latest_bank_account,
    records.latest_billing_address,
    scope.latest_valid_agreement,
    scope.master_scope,
    # Audits
    amounts.tax_rate_deviations,
    amounts.credit_note_offsets,
    banking.shared_bank_accounts,
    banking.iban_validation,
    changes.erp_amount_revisions,
    changes.profile_change_log,
    changes.hr_warehouse_differences,
    collation.collation_audit,
    controls.approver_conflicts_of_interest,
    controls.approver_coverage_gaps,
    controls.payments_before_clearance,
    controls.invoice_number_gaps,
    duplicates.duplicate_portal_invoices,
    duplicates.duplicate_erp_payments,
    grain.master_grain_violations,
    grain.inflated_invoices,
    grain.vanished_invoices,
    integrity.orphan_references,
    integrity.code_list_defects,
    integrity.erp_history_integrity,
    integrity.profile_version_integrity,
    matching.invoice_match_outcomes,
    matching.reconciliation_scorecard,
    matching.erp_invoices_without_portal,
    matching.technical_id_crosscheck,
    matching.near_number_matches,
    matching.invoice_timeline_audit,
    people.scope_exclusion_reasons,
    people.payment_readiness,
    people.profile_as_of_invoice,
    people.dormant_freelancers,
    people.invoiced_flag_mismatches,
    people.billing_address_fallbacks,
    selection.invoice_amount_outliers,
    selection.audit_sample,
    suppliers.supplier_mismatch,
    suppliers.supplier_mapping_conflicts,
    suppliers.supplier_as_of_invoice,
    # Reports
    activity.activity_invoice_months,
    activity.unbilled_activity_streaks,
    activity.freelancer_retention,
    estimates.approx_active_freelancers,
    estimates.approx_payment_time_quantiles,
    estimates.approx_heavy_accounts,
    payables.open_invoice_aging,
    payables.open_payables_trend,
    payables.payment_punctuality,
    payables.spend_rollup,
    payables.freelancer_statement,
    payables.supplier_monthly_balance,
    payables.top_suppliers_by_spend,
    statuses.status_crosswalk,
    statuses.rejection_reason_summary,
    statuses.erp_status_transitions,
    workforce.onboarding_funnel,
    workforce.supplier_sync_latency,
    workforce.monthly_headcount,
    # Approver and identity graphs
    approvers.approver_chains,
    approvers.approver_team_rollup,
    identities.linked_identity_groups,
    # Models
    forecast.cash_outflow_forecast,
    linkage.duplicate_person_linkage,
    predictions.invoice_rejection_risk,
    predictions.payment_time_prediction,
    segments.freelancer_segments,
    # Streaming jobs
    erp_streams.stream_erp_current_state,
    matching_streams.stream_invoice_matching,
    matching_streams.stream_unreceived_invoice_alerts,
    portal_streams.stream_presence_flags,
    portal_streams.stream_invoice_intake,
    portal_streams.stream_daily_activity,
)

JOBS: dict[str, Job] = {job.__name__: job for job in _JOBS}


def get_job_description(job: Job) -> str:
    return job.__doc__.splitlines()[0]
