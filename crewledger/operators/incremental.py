"""Incremental load operators that compare a batch with a much larger stored table without shuffling the table."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from crewledger.functions.columns import Keys, all_not_null, all_of, key_list
from crewledger.operators.joins import lookup_join
from crewledger.operators.sizing import is_large
from crewledger.storage.scratch import materialize, materialize_with_metrics
from crewledger.storage.store import Store

_MAX_IN_LIST_VALUES = 32


def filter_by_batch_keys(table: DataFrame, batch: DataFrame, keys: Keys) -> DataFrame:
    """Return the rows of ``table`` whose keys appear in ``batch``. A large table is scanned only once.

    The batch keys are materialized first so that Spark knows their size and can broadcast them. They are also
    pushed down to the scan as predicates, to skip files and pages that cannot match.
    """
    keys = key_list(keys)
    batch_keys = batch.select(*keys).where(all_not_null(*keys)).distinct()
    if not is_large(table):
        return table.join(batch_keys, keys, "left_semi").select(*table.columns)
    # Collect values as strings because very early dates do not round-trip through Python.
    batch_keys, max_values = materialize_with_metrics(
        batch_keys, **{key: F.max(key).cast("string") for key in keys}
    )
    candidates = table.where(
        all_of(_build_pushdown_filter(batch_keys, key, max_values[key]) for key in keys)
    )
    return materialize(
        lookup_join(candidates, batch_keys, keys, "left_semi").select(*table.columns)
    )


def _build_pushdown_filter(
    batch_keys: DataFrame, key: str, max_value: str | None
) -> Column:
    """Match the lowest values by equality and the rest by range. Ids grow over time, so the lowest are late arrivals."""
    column = col(key)
    data_type = batch_keys.schema[key].dataType
    lowest_keys = (
        batch_keys.select(key)
        .distinct()
        .orderBy(key)
        .limit(_MAX_IN_LIST_VALUES)
        .select(column.cast("string"))
        .collect()
    )
    values = [lit(text).cast(data_type) for (text,) in lowest_keys]
    in_range = (
        column.between(values[-1], lit(max_value).cast(data_type))
        if values
        else lit(False)
    )
    return reduce(or_, [column == value for value in values], in_range)


def read_stored_matches(
    store: Store, table_name: str, batch: DataFrame, keys: Keys
) -> DataFrame:
    """Apply ``filter_by_batch_keys`` to a stored table that may not exist yet, using the columns of ``batch``."""
    stored = store.read_or_empty(table_name, batch)
    return filter_by_batch_keys(stored, batch, keys) if table_name in store else stored


def append_new_rows(
    store: Store, table_name: str, batch: DataFrame, keys: Keys, partition_by: Keys = ()
) -> DataFrame:
    """Idempotently append the rows whose keys are not yet in the table, and return them.

    ``batch`` must have one row per key.
    """
    keys = key_list(keys)
    existing_keys = store.read_or_empty(table_name, batch.select(*keys))
    if is_large(existing_keys):
        existing_keys = filter_by_batch_keys(existing_keys, batch, keys)
    return store.append(
        table_name,
        batch.join(existing_keys, keys, "left_anti").select(*batch.columns),
        partition_by,
    )
