"""Row factories for hand-written source tables. Tests override only the default values relevant to them."""

from __future__ import annotations

from crewledger.sources.schemas import SCHEMAS
from tests.support import with_sequential_ids

EARLY, LATE = "2025-01-01", "2025-08-01"

BUSINESS_UNITS = [
    {"business_unit_code": "EU_FR", "region": "Europe", "is_active_entity": 1},
    {"business_unit_code": "EU_UK", "region": "Europe", "is_active_entity": 0},
    {"business_unit_code": "NA_CA", "region": "America", "is_active_entity": 1},
]

IN_SCOPE_PROFILE = {
    "freelancer_id": 1,
    "is_active": 1,
    "business_unit": "EU_FR",
    "worker_type": "Consultant",
    "engagement_status": "Active",
    "agreement_type": "Freelance",
    "employed_by": "AGENCY",
}


def make_profiles(*overrides):
    return with_sequential_ids(
        "system_key", *[IN_SCOPE_PROFILE | override for override in overrides]
    )


def make_code_lists(**code_lists):
    return [
        {"list_name": name, "code": code, "label": label}
        for name, rows in code_lists.items()
        for code, label in rows
    ]


STATUSES = make_code_lists(
    t_ord_invoice=[
        (1, "Received"),
        (3, "Approved"),
        (5, "Paid"),
        (6, "Rejected"),
        (7, "Cancelled"),
    ]
)
APPROVED, PAID, REJECTED, CANCELLED = 3, 5, 6, 7

HR_RECORD_CODES = make_code_lists(
    bank_type=[(1, "Invoices"), (2, "invoices "), (3, " Invoices")],
    address_type=[(1, "Invoicing"), (2, "INVOICING")],
    banking_system=[(1, "Wire")],
    city=[(1, "Aville")],
    country=[(1, "Xland")],
    document_category=[(5, "Incorporation"), (6, "incorporation"), (20, "Bank letter")],
)


def make_log_row(name, freelancer, created=None, **others):
    return {
        "log_name": name,
        "freelancer_id": freelancer,
        "created_date": created,
        **others,
    }


def make_supplier_sync_row(supplier_id, created=EARLY, **others):
    row = {
        "log_name": "erp_supplier",
        "freelancer_id": 1,
        "erp_supplier_id": supplier_id,
        "created_date": created,
    }
    return row | others


def entered(number, created=EARLY, **others):
    return {
        "freelancer_id": 1,
        "erp_invoice_number": number,
        "created_date": created,
    } | others


def make_erp_row(number, invoice_id, active=1, **others):
    row = {
        "supplier_invoice_number": number,
        "invoice_id": invoice_id,
        "active": active,
    }
    return row | {"supplier_id": 50, "valid_from": EARLY, "currency_id": "EUR"} | others


def make_erp_row_with_amounts(invoice_id, gross, net=None, **others):
    return (
        make_erp_row(
            f"N{invoice_id}",
            invoice_id,
            total_amount_incl_tax=gross,
            total_amount_excl_tax=net,
        )
        | others
    )


def make_hr_record_tables(accounts=(), addresses=()):
    """Build HR tables from invoicing accounts and addresses, each a (freelancer ID, column overrides) pair."""
    freelancer_ids = sorted(
        {freelancer_id for freelancer_id, _ in (*accounts, *addresses)}
    )
    bank_links = [
        {"internal_record_id": freelancer_id, "bank_type_code": 1} | row
        for freelancer_id, row in accounts
    ]
    address_links = [
        {"internal_record_id": freelancer_id, "address_type_code": 1} | row
        for freelancer_id, row in addresses
    ]
    return {
        "hr_workers": [
            {"freelancer_id": freelancer_id} for freelancer_id in freelancer_ids
        ],
        "internal_records": [
            {"internal_record_id": freelancer_id, "freelancer_id": freelancer_id}
            for freelancer_id in freelancer_ids
        ],
        "record_links": [
            {
                column: value
                for column, value in link.items()
                if column in SCHEMAS["record_links"].names
            }
            for link in with_sequential_ids("bank_information_id", *bank_links)
            + with_sequential_ids("address_id", *address_links)
        ],
        "bank_details": with_sequential_ids(
            "bank_information_id",
            *[
                {"system_code": 1} | _drop_column(row, "bank_type_code")
                for _, row in accounts
            ],
        ),
        "addresses": with_sequential_ids(
            "address_id",
            *[
                {"city_code": 1, "country_code": 1}
                | _drop_column(row, "address_type_code")
                for _, row in addresses
            ],
        ),
    }


def _drop_column(row, column):
    return {name: value for name, value in row.items() if name != column}


def make_invoice_tables(portal_rows, erp_rows, log_rows=(make_supplier_sync_row(50),)):
    return {
        "portal_log": with_sequential_ids("log_id", *log_rows),
        "portal_invoices": with_sequential_ids("portal_invoice_id", *portal_rows),
        "erp_invoices": with_sequential_ids("history_key", *erp_rows),
    }
