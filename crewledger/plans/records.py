"""Bank accounts and addresses, joined to freelancers through their HR records and a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from crewledger.functions.columns import all_not_null
from crewledger.operators.joins import Lookup, join_lookup_chain, lookup_join
from crewledger.operators.ranking import latest_per_key
from crewledger.operators.skew import HotKeys
from crewledger.plans import lookups
from crewledger.sources.extract import Extract, Source, open_extract

# Labels of the link types that are used for invoicing.
INVOICING_BANK_TYPE = "Invoices"
INVOICING_ADDRESS_TYPE = "Invoicing"


def get_invoicing_bank_links(extract: Extract) -> DataFrame:
    bank_types_df = lookups.codes(
        extract, lookups.BANK_TYPES, "bank_type_code", INVOICING_BANK_TYPE
    )
    return lookup_join(
        extract["record_links"], bank_types_df, "bank_type_code", "left_semi"
    )


def get_invoicing_address_links(extract: Extract) -> DataFrame:
    address_types_df = lookups.codes(
        extract, lookups.ADDRESS_TYPES, "address_type_code", INVOICING_ADDRESS_TYPE
    )
    return lookup_join(
        extract["record_links"], address_types_df, "address_type_code", "left_semi"
    )


def get_enabled_accounts(extract: Extract) -> DataFrame:
    """Return enabled bank accounts, treating a null ``is_disabled`` as enabled."""
    return extract["bank_details"].where(
        col("is_disabled").isNull() | (col("is_disabled") == 0)
    )


def join_to_freelancers(
    extract: Extract, links_df: DataFrame, targets_df: DataFrame, target_key: str
) -> DataFrame:
    """Return the ``targets_df`` rows referenced by ``links_df``, with the ``freelancer_id`` of each linked HR record.

    HR records and targets are deduplicated first, so there is at most one row per link. Deduplicating on
    the ID alone lets the join reuse the same shuffle.
    """
    has_join_keys = all_not_null("internal_record_id", target_key)
    all_links_df = extract["record_links"].where(has_join_keys)
    hr_records_df = (
        extract["internal_records"]
        .where(all_not_null("freelancer_id"))
        .dropDuplicates(["internal_record_id"])
    )
    return join_lookup_chain(
        links_df.where(has_join_keys).select("internal_record_id", target_key),
        Lookup(
            hr_records_df,
            "internal_record_id",
            "inner",
            HotKeys(all_links_df, "internal_record_id"),
        ),
        Lookup(
            targets_df.dropDuplicates([target_key]),
            target_key,
            "inner",
            HotKeys(all_links_df, target_key),
        ),
    ).select("freelancer_id", *targets_df.columns)


def filter_to_hr_workers(extract: Extract, freelancers_df: DataFrame) -> DataFrame:
    """Keep only the freelancers present in ``hr_workers``. Expects one row per freelancer."""
    hr_worker_ids_df = extract["hr_workers"].select("freelancer_id").distinct()
    # Use an inner join because Spark would push a semi join below the upstream deduplication.
    return freelancers_df.join(hr_worker_ids_df, "freelancer_id")


def get_usable_accounts(extract: Extract) -> DataFrame:
    """Return enabled accounts whose banking system is in the lookup table."""
    systems_df = lookups.get_code_labels(
        extract, lookups.BANKING_SYSTEMS, "system_code", "banking_system"
    )
    accounts_df = lookup_join(
        get_enabled_accounts(extract), systems_df, "system_code", "inner"
    )
    return accounts_df.select(
        "bank_information_id", "bank_name", "bic", "iban", "banking_system"
    )


def get_complete_addresses(extract: Extract) -> DataFrame:
    """Return addresses whose city and country are both in the lookup tables."""
    cities_df = lookups.get_code_labels(extract, lookups.CITIES, "city_code", "city")
    countries_df = lookups.get_code_labels(
        extract, lookups.COUNTRIES, "country_code", "country"
    )
    addresses_df = join_lookup_chain(
        extract["addresses"].withColumnRenamed("street_line", "address_line"),
        Lookup(cities_df, "city_code", "inner"),
        Lookup(
            countries_df,
            "country_code",
            "inner",
            extract.hot_keys("addresses", "country_code"),
        ),
    )
    return addresses_df.select(
        "address_id", "address_line", "zip_code", "city", "country"
    )


def latest_bank_account(spark: SparkSession, source: Source) -> DataFrame:
    """Return each worker's latest invoicing account that is enabled and has a known banking system."""
    extract = open_extract(spark, source)
    return _get_latest_per_freelancer(
        extract,
        get_invoicing_bank_links(extract),
        get_usable_accounts(extract),
        "bank_information_id",
    )


def latest_billing_address(spark: SparkSession, source: Source) -> DataFrame:
    """Return each worker's latest invoicing address with a known city and country.

    Incomplete addresses are skipped, so an older one may be used; ``billing_address_fallbacks`` lists those cases.
    """
    extract = open_extract(spark, source)
    return _get_latest_per_freelancer(
        extract,
        get_invoicing_address_links(extract),
        get_complete_addresses(extract),
        "address_id",
    )


def _get_latest_per_freelancer(
    extract: Extract, links_df: DataFrame, targets_df: DataFrame, target_key: str
) -> DataFrame:
    linked_df = join_to_freelancers(extract, links_df, targets_df, target_key)
    return filter_to_hr_workers(
        extract, latest_per_key(linked_df, "freelancer_id", target_key)
    )
