"""Helpers for running vectorized code on executors with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Iterator
from functools import cache, lru_cache
from io import BytesIO
from pathlib import Path
from typing import Generic, TypeVar
from zipfile import ZipFile

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from crewledger.functions.columns import as_column
from crewledger.llm.ragged import from_binary, iter_row_slices, to_list
from crewledger.storage.files import SharedPath
from crewledger.storage.scratch import create_scratch_folder

# Intermediate arrays are tens of times larger than the input text, so batches are processed in slices.
SLICE_BYTES = 2**21

# The JVM and the Python worker each hold several copies of a batch, and Spark's default limit is 64 MB.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

Value = TypeVar("Value")


def sanitize_text(column: Column | str) -> Column:
    """Normalize text for all operators: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(as_column(column).cast("string"), lit("")))


def iter_array_slices(values: pa.Array) -> Iterator[pa.Array]:
    """Iterate over a string or binary array in slices of about ``SLICE_BYTES``, without splitting any value."""
    return (
        values[row_slice]
        for row_slice in iter_row_slices(from_binary(values)[1], SLICE_BYTES)
    )


def apply_arrow_udf(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` as an Arrow UDF, one slice at a time, to a non-null string or binary column."""
    prepare_workers()

    def process_batch(batch: pa.Array) -> pa.Array:
        result = pa.concat_arrays(
            [func(batch_slice) for batch_slice in iter_array_slices(batch)]
        )
        pa.default_memory_pool().release_unused()
        return result

    return arrow_udf(process_batch, return_type)(column)


@lru_cache(maxsize=1)
def per_worker(build: Callable[[Hashable], Value], settings: Hashable) -> Value:
    """Return ``build(settings)``, cached across tasks in each Python worker until called with different arguments."""
    return build(settings)


class WordCache(Generic[Value]):
    """Caches a function's results for about ``capacity`` words.

    When full, it evicts the most recently added third, since frequent words tend to appear early in a corpus.
    """

    # Longer words rarely repeat, and caching them would make memory usage data-dependent.
    LONGEST_WORD = 40

    def __init__(
        self, compute: Callable[[list[str]], Iterable[Value]], capacity: int = 600_000
    ):
        self._compute = compute
        self._capacity = capacity
        self._known: dict[str, Value] = {}

    def __call__(self, vocabulary: pa.Array) -> list[Value]:
        if len(self._known) > self._capacity:
            for _ in range(len(self._known) - 2 * self._capacity // 3):
                self._known.popitem()
        words = to_list(vocabulary)
        values = list(map(self._known.get, words))
        cache_misses = [i for i, value in enumerate(values) if value is None]
        if cache_misses:
            for i, value in zip(
                cache_misses,
                self._compute([words[i] for i in cache_misses]),
                strict=True,
            ):
                values[i] = value
                if len(words[i]) <= self.LONGEST_WORD:
                    self._known[words[i]] = value
        return values


def prepare_workers() -> None:
    """Make this library importable on all executors and limit the Arrow batch size unless already configured."""
    spark = SparkSession.active()
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    _distribute_package_once(spark.sparkContext)


@cache
def _distribute_package_once(context: SparkContext) -> None:
    spark = SparkSession.active()
    package = Path(__file__).parents[1]
    if not package.is_dir():
        # The package was imported from an archive, which spark-submit has already distributed to the executors.
        return
    buffer = BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in sorted(package.rglob("*.py")):
            archive.write(module, module.relative_to(package.parent))
    folder = SharedPath(spark, create_scratch_folder(spark, "code"))
    folder.create_file(f"{package.name}.zip", buffer.getvalue())
    context.addPyFile(str(folder / f"{package.name}.zip"))
