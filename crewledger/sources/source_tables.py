"""Source-to-target mappings from source system tables to working tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass


@dataclass(frozen=True)
class SourceTable:
    """Mapping for one source table. ``columns`` maps target to source column names; unmapped columns are null.

    ``tag`` names the log or code list in the source. If ``loaded`` is false, the table is only validated.
    """

    target: str
    columns: Mapping[str, str]
    tag: str | None = None
    loaded: bool = True


def _define_table(target: str, **columns: str) -> SourceTable:
    return SourceTable(target, columns)


def _define_log(name: str, **columns: str) -> SourceTable:
    common_cols = {
        "log_id": "log_id",
        "freelancer_id": "FreelancerID",
        "created_date": "created_date",
    }
    return SourceTable("portal_log", common_cols | columns, name)


def _define_code_list(
    name: str, code_col: str, label_col: str = "Label"
) -> SourceTable:
    return SourceTable("lookups", {"code": code_col, "label": label_col}, name)


_WORKER_COLUMN_MAPPING = {
    "freelancer_id": "FreelancerID",
    "internal_profile_id": "InternalProfileID",
    "approver_id": "ApproverID",
    "email": "Email",
    "first_name": "FirstName",
    "last_name": "LastName",
}

# Table and column names in the warehouse and staging databases. Lowercase columns are added by the export.
SOURCE_TABLES: Mapping[str, SourceTable] = {
    "Dim_WorkerProfile": _define_table(
        "worker_profiles",
        system_key="SystemKey",
        freelancer_id="FreelancerID",
        internal_profile_id="InternalProfileID",
        primary_email="PrimaryEmail",
        first_name="FirstName",
        last_name="LastName",
        approver_id="ApproverID",
        profile_created_date="ProfileCreatedDate",
        active_start_time="ActiveStartTime",
        active_end_time="ActiveEndTime",
        is_active="IsActive",
        business_unit="BusinessUnit",
        worker_type="WorkerType",
        engagement_status="EngagementStatus",
        agreement_type="AgreementType",
        employed_by="EmployedBy",
    ),
    "Dim_BusinessUnit": _define_table(
        "business_units",
        business_unit_code="BusinessUnitCode",
        country_code="CountryCode",
        country_name="CountryName",
        region="Region",
        is_active_entity="IsActiveEntity",
    ),
    "dbo_Worker": SourceTable("hr_workers", _WORKER_COLUMN_MAPPING),
    "Raw_Worker": SourceTable(
        "hr_workers", {"freelancer_id": "FreelancerID"}, loaded=False
    ),
    "dbo_Applicant": _define_table(
        "applicants",
        internal_profile_id="InternalProfileID",
        first_name="FirstName",
        last_name="LastName",
        personal_email="PersonalEmail",
    ),
    "Raw_InternalRecord": _define_table(
        "internal_records",
        internal_record_id="InternalRecordID",
        freelancer_id="FreelancerID",
    ),
    "Raw_BankInformation_Link": _define_table(
        "record_links",
        internal_record_id="InternalRecordID",
        bank_information_id="BankInformationId",
        bank_type_code="BankInformationTypeId",
    ),
    "Raw_RecordAddress": _define_table(
        "record_links",
        internal_record_id="InternalRecordID",
        address_id="AddressID",
        address_type_code="AddressTypeID",
    ),
    "Raw_BankDetails": _define_table(
        "bank_details",
        bank_information_id="BankInformationId",
        bank_name="Label",
        bic="BIC",
        iban="IBAN",
        is_disabled="IsDisabled",
        system_code="BankInformationSystemId",
    ),
    "Raw_AddressMaster": _define_table(
        "addresses",
        address_id="AddressID",
        street_line="StreetLine",
        zip_code="ZipCode",
        city_code="CityID",
        country_code="CountryID",
    ),
    "StatusLookup": _define_table(
        "lookups", list_name="tdesc_name", code="status", label="label"
    ),
    "Raw_BankAccountType": _define_code_list("bank_type", "BankInformationTypeId"),
    "Raw_BankingSystem": _define_code_list("banking_system", "BankInformationSystemId"),
    "Raw_DocumentCategory": _define_code_list("document_category", "CategoryId"),
    "Raw_AddressType": _define_code_list("address_type", "AddressTypeID"),
    "Raw_City": _define_code_list("city", "CityID", "CityName"),
    "Raw_Country": _define_code_list("country", "CountryID", "CountryName"),
    "Log_Experience": _define_log("experience"),
    "Log_Documents": _define_log("documents"),
    "Log_SupplierRequest": _define_log("supplier_request"),
    "Log_Timesheets": _define_log("timesheets"),
    "Log_Invoices": _define_log("invoices"),
    "Log_CorporateInfo": _define_log("corporate_info"),
    "Log_TermsOfService": _define_log(
        "terms", created_date="CreatedDate", is_accepted="IsAccepted"
    ),
    "Log_Notifications": _define_log("notifications", is_deleted="IsDeleted"),
    "Log_ERPSupplier": _define_log(
        "erp_supplier",
        created_date="CreatedDate",
        updated_date="UpdatedDate",
        erp_supplier_id="ERPSupplierID",
    ),
    "Raw_DocumentInfo": _define_log(
        "compliance_docs", category_code="CategoryId", is_disabled="IsDisabled"
    ),
    "Log_Invoice": _define_table(
        "portal_invoices",
        portal_invoice_id="PortalInvoiceID",
        erp_invoice_number="ERPInvoiceNumber",
        erp_technical_invoice_id="ERPTechnicalInvoiceID",
        freelancer_id="FreelancerID",
        status_code="StatusId",
        invoice_date="InvoiceDate",
        created_date="CreatedDate",
        is_draft="IsDraft",
    ),
    "Dim_HistorizedInvoices": _define_table(
        "erp_invoices",
        history_key="history_key",
        invoice_id="invoice_id",
        invoice_code="invoice_code",
        supplier_invoice_number="supplier_invoice_number",
        supplier_id="supplier_id",
        status_code="status_code",
        rejection_reason="RejectionReason",
        total_amount_excl_tax="total_amount_excl_tax",
        total_amount_incl_tax="total_amount_incl_tax",
        currency_id="currency_id",
        received_date="received_date",
        due_date="due_date",
        payment_date="payment_date",
        valid_from="valid_from",
        active="Active",
    ),
}
