"""Generators for small, synthetic source tables with dirty but schema-valid data.

Values are sampled from low-cardinality pools to produce duplicate keys, timestamp ties and cyclic references.
Nullable columns are often null. In each table, one hot key and one duplicate group each cover about a third of the rows.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from random import Random

# Text that is deliberately hard to compare, quote and parse.
INVOICE_NUMBERS = [
    "A-1",
    "a-1",
    "A-1 ",
    " A-1",
    "A1",
    "A-11",
    "A-111",
    "A-2",
    "B/1",
    "b 12",
    "É-1",
    "é-1",
    "",
    "  ",
    "-",
    "7",
]
REASONS = [
    "Late: see\nnote",
    " late ",
    "LATE",
    'No "PO", sorry',
    ": only a note",
    "",
    "back\\slash\\",
    "請求\r\n不明",
]
NAMES = ["Ana", "ana ", "ANA", "Anna", "Žofie", "Νικοσ", "", "Bo"]
# Synthetic IBANs. The first three are formatting variants of one account, with valid check digits.
IBANS = [
    "XA58100000000000271828",
    "XA58 1000 0000 0000 2718 28",
    "xa58100000000000271828",
    "XA59100000000000271828",
    "XA58100000000000271828\n",
    "XA58",
    "",
    " ",
    "--",
]
CODE_LISTS = {
    "t_ord_invoice": ["Received", "Paid", "Rejected", "Cancelled", "paid"],
    "bank_type": ["Invoices", "Invoices", "invoices "],
    "banking_system": ["Wire", "Ähre", "wire"],
    "document_category": ["Incorporation", "incorporation"],
    "address_type": ["Invoicing", "Invoicing", "Home"],
    "city": ["Aville", "Beton"],
    "country": ["Xland", "Yland"],
}

NUM_FREELANCERS = 60


class _RandomDataGenerator(Random):
    def one_of(self, values: list, null_rate: float = 0.08):
        return None if self.random() < null_rate else self.choice(values)

    def mostly(self, default: object, *alternatives: object):
        return default if self.random() < 0.85 else self.choice([None, *alternatives])

    def key(self, upper_bound: int, hot: int = 1):
        return hot if self.random() < 0.33 else self.one_of(range(-2, upper_bound))

    def flag(self):
        return self.one_of([0, 1])

    def time(self):
        month_start = datetime(self.choice([2024, 2025, 2025]), self.randint(1, 12), 1)
        offsets = [
            timedelta(0),
            timedelta(0),
            timedelta(microseconds=-1),
            timedelta(days=7),
            timedelta(hours=300),
        ]
        return self.mostly(
            month_start + self.choice(offsets),
            datetime(2021, 3, 30, 2, 30),
            datetime(2026, 2, 1),
            month_start,
        )

    def number(self):
        return (
            "A-1"
            if self.random() < 0.33
            else self.one_of([*INVOICE_NUMBERS, *[f"N{self.randrange(40)}"] * 8])
        )

    def amount(self):
        return self.one_of(
            [
                "100",
                "100",
                "100.0001",
                "300.0002",
                "-100",
                "0",
                "999999999999999.9999",
                "42.5",
            ]
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = (
            rows
            + self.choices(rows, k=len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 2)
        )
        self.shuffle(rows)
        return rows


def generate_messy_tables(seed: int) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    return {
        "worker_profiles": [_generate_profile(rng, key) for key in range(240)],
        "business_units": [
            {
                "business_unit_code": code,
                "region": rng.one_of(["North", "South"], 0.2),
                "is_active_entity": is_active,
            }
            for code, is_active in [
                ("EU_FR", 1),
                ("EU_PL", 1),
                ("EU_PL", 1),
                ("EU_UK", 0),
                ("NA_CA", 1),
                (None, 1),
            ]
        ],
        "hr_workers": [_generate_worker(rng) for _ in range(120)],
        "applicants": [
            {
                "internal_profile_id": rng.key(200, hot=5),
                "first_name": rng.one_of(NAMES),
                "personal_email": email,
            }
            for email in (
                rng.one_of(["", f"M{rng.randrange(90)}@x ", f"m{rng.randrange(90)}@x"])
                for _ in range(90)
            )
        ],
        "internal_records": rng.with_copies(
            [
                {
                    "internal_record_id": record_id,
                    "freelancer_id": rng.key(NUM_FREELANCERS),
                }
                for record_id in range(80)
            ]
        ),
        "record_links": rng.with_copies([_generate_link(rng) for _ in range(400)]),
        "bank_details": rng.with_copies(
            [_generate_account(rng, account_id) for account_id in range(300)]
        ),
        "addresses": rng.with_copies(
            [_generate_address(rng, address_id) for address_id in range(300)]
        ),
        "lookups": [
            {
                "list_name": name,
                "code": code,
                "label": labels[0] if code == 1 else rng.one_of(labels),
            }
            for name, labels in CODE_LISTS.items()
            for code in [1, 2, 2, 3, 4, 20, None]
        ],
        "portal_log": rng.with_copies(
            [_generate_log_entry(rng, log_id) for log_id in range(1500)]
        ),
        "portal_invoices": rng.with_copies(
            [_generate_portal_invoice(rng, invoice_id) for invoice_id in range(300)]
        ),
        "erp_invoices": [_generate_erp_version(rng, key) for key in range(700)],
        "portal_claims": rng.with_copies(
            [_generate_claim(rng, invoice_id) for invoice_id in range(20, 320)]
        ),
        "exchange_rates": [_generate_exchange_rate(rng, key) for key in range(120)],
    }


def _generate_profile(rng: _RandomDataGenerator, system_key: int) -> dict:
    return {
        "system_key": system_key,
        "freelancer_id": rng.key(NUM_FREELANCERS),
        "internal_profile_id": rng.key(3),
        "primary_email": rng.one_of(NAMES),
        "first_name": rng.one_of(NAMES),
        "last_name": rng.one_of(NAMES),
        "approver_id": rng.key(3),
        "profile_created_date": rng.time(),
        "active_start_time": rng.time(),
        "active_end_time": rng.mostly(rng.time()),
        "is_active": rng.flag(),
        "business_unit": rng.mostly(
            "EU_FR", "EU_PL", "EU_PL", "EU_UK", "NA_CA", "eu_fr"
        ),
        "worker_type": rng.mostly("Consultant", "Employee"),
        "engagement_status": rng.mostly("Active", "Recruited", "Terminated", "Active "),
        "agreement_type": rng.one_of(
            ["Freelance", "Freelance", "Undefined", "Salaried"]
        ),
        "employed_by": rng.mostly("AGENCY", "INTERNAL_SELF_EMP"),
    }


def _generate_worker(rng: _RandomDataGenerator) -> dict:
    return {
        "freelancer_id": rng.key(NUM_FREELANCERS, hot=2),
        "internal_profile_id": rng.key(200),
        "approver_id": rng.key(NUM_FREELANCERS, hot=50),
        "email": rng.one_of(NAMES),
        "first_name": rng.one_of(NAMES),
        "last_name": rng.one_of(NAMES),
    }


def _generate_link(rng: _RandomDataGenerator) -> dict:
    id_column, type_column = rng.choice(
        [("bank_information_id", "bank_type_code"), ("address_id", "address_type_code")]
    )
    return {
        "internal_record_id": rng.key(85),
        id_column: rng.key(310),
        type_column: rng.key(5),
    }


def _generate_account(rng: _RandomDataGenerator, account_id: int) -> dict:
    return {
        "bank_information_id": account_id,
        "bank_name": rng.one_of(NAMES),
        "iban": rng.mostly(f"XB{rng.randrange(300):020d}", *IBANS),
        "is_disabled": rng.flag(),
        "system_code": rng.key(5),
    }


def _generate_address(rng: _RandomDataGenerator, address_id: int) -> dict:
    return {
        "address_id": address_id,
        "street_line": rng.one_of([*REASONS, " "]),
        "zip_code": rng.one_of(["007", "7"]),
        "city_code": rng.key(5),
        "country_code": rng.key(5),
    }


def _generate_log_entry(rng: _RandomDataGenerator, log_id: int) -> dict:
    rare_log_names = [
        "experience",
        "documents",
        "supplier_request",
        "invoices",
        "corporate_info",
        "terms",
        "notifications",
    ]
    freelancer_id = rng.key(NUM_FREELANCERS)
    return {
        "log_id": log_id,
        "log_name": rng.choice(
            [
                *rare_log_names,
                "Terms",
                *["compliance_docs", "erp_supplier"] * 2,
                *["timesheets"] * 6,
            ]
        ),
        "freelancer_id": freelancer_id,
        "created_date": rng.time(),
        "updated_date": rng.time(),
        "erp_supplier_id": rng.key(2 if freelancer_id == 1 else 12),
        "is_accepted": rng.flag(),
        "is_deleted": rng.flag(),
        "category_code": rng.one_of([1, 2, 3, 20, 21]),
        "is_disabled": rng.flag(),
    }


def _generate_portal_invoice(rng: _RandomDataGenerator, invoice_id: int) -> dict:
    return {
        "portal_invoice_id": invoice_id,
        "erp_invoice_number": rng.number(),
        "erp_technical_invoice_id": rng.key(320),
        "freelancer_id": rng.key(NUM_FREELANCERS + 5),
        "status_code": rng.key(4),
        "invoice_date": rng.time(),
        "created_date": rng.time(),
        "is_draft": rng.mostly(0, 1),
    }


def _generate_erp_version(rng: _RandomDataGenerator, history_key: int) -> dict:
    return {
        "history_key": history_key,
        "invoice_id": rng.key(300),
        "invoice_code": rng.one_of(NAMES),
        "supplier_invoice_number": rng.number(),
        "supplier_id": rng.key(14),
        "status_code": rng.key(6),
        "rejection_reason": rng.one_of(REASONS, 0.6),
        "total_amount_excl_tax": rng.amount(),
        "total_amount_incl_tax": rng.amount(),
        "currency_id": rng.mostly("EUR", "eur", ""),
        "received_date": rng.time(),
        "due_date": rng.time(),
        "payment_date": rng.one_of([rng.time()], 0.4),
        "valid_from": rng.time(),
        "active": rng.flag(),
    }


def _generate_claim(rng: _RandomDataGenerator, invoice_id: int) -> dict:
    return {
        "portal_invoice_id": invoice_id,
        "currency_id": rng.mostly("EUR", "eur ", "USD"),
        "claimed_net": rng.amount(),
        "claimed_gross": rng.amount(),
    }


def _generate_exchange_rate(rng: _RandomDataGenerator, rate_key: int) -> dict:
    return {
        "rate_key": rate_key,
        "currency_id": rng.one_of(["eur", "eur", "", "EUR"]),
        "rate_date": rng.time(),
        "units_per_euro": rng.one_of(["0", "-1", "0.5", "2", "25"]),
    }
