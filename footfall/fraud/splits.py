"""Deterministic, hash-based train, validation and test splits.

Rows are assigned by a hash of their key and the seed, so the result is unaffected by storage order
or task retries. The test fraction is taken first, and the validation fraction from the remainder.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from footfall.session import run_concurrently

SEED = 42
TEST_FRACTION = 0.1
VALIDATION_FRACTION = 0.1

_HASH_BITS = 60
_BITS_PER_PASS = 12
# Maximum number of rows to sort. Larger hash buckets are subdivided first.
_SORTABLE = 50_000


def stable_split(
    rows: DataFrame,
    key: Sequence[str],
    test: float = TEST_FRACTION,
    validation: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` from the key hash alone. Sizes are approximate, but assignments never change."""
    normalized_hash = _hash_key(key, seed) / float(1 << _HASH_BITS)
    return rows.withColumn(
        "split",
        _name(normalized_hash < test, normalized_hash < test + (1 - test) * validation),
    )


def exact_split(
    rows: DataFrame,
    key: Sequence[str],
    test: float = TEST_FRACTION,
    validation: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Add ``split`` with exact test and validation sizes, both rounded up. ``key`` must be unique.

    The input rows are not shuffled. Histograms of the key hashes locate the two boundary rows, and
    every row is then compared with them. This takes several passes, so cache ``rows`` if it is
    expensive to compute.
    """
    sort_key = [_hash_key(key, seed).alias("lot"), *map(F.col, key)]
    hashed_df = rows.select(*sort_key)
    shift = _HASH_BITS - _BITS_PER_PASS
    histogram = _compute_hash_histogram(hashed_df, shift)
    total_count = sum(size for _, size in histogram)
    test_count = math.ceil(total_count * Fraction(str(test)))
    validation_count = math.ceil((total_count - test_count) * Fraction(str(validation)))

    def is_in_first_n(n: int) -> Column:
        if n == 0:
            return F.lit(False)
        boundary = _find_row_at_rank(hashed_df, n, histogram, shift)
        return F.struct(*sort_key) <= F.struct(*map(F.lit, boundary)).cast(
            hashed_df.schema.simpleString()
        )

    in_test, in_holdout = run_concurrently(
        rows.sparkSession,
        lambda: is_in_first_n(test_count),
        lambda: is_in_first_n(test_count + validation_count),
    )
    return rows.withColumn("split", _name(in_test, in_holdout))


def _name(in_test: Column, in_holdout: Column) -> Column:
    return F.when(in_test, "test").when(in_holdout, "validation").otherwise("train")


def _hash_key(key: Sequence[str], seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key), 64 - _HASH_BITS)


def _compute_hash_histogram(hashed_df: DataFrame, shift: int) -> list[Row]:
    return sorted(hashed_df.groupBy(F.shiftright("lot", shift)).count().collect())


def _find_row_at_rank(
    hashed_df: DataFrame, rank: int, histogram: list[Row], shift: int
) -> Row:
    """Return the row at the 1-based ``rank`` in (hash, key) order, without a global sort."""
    for bucket, size in histogram:
        if rank <= size:
            break
        rank -= size
    hashed_df = hashed_df.filter(F.shiftright("lot", shift) == bucket)
    if size <= _SORTABLE or shift == 0:
        return hashed_df.orderBy(*hashed_df.columns).offset(rank - 1).first()
    shift -= _BITS_PER_PASS
    return _find_row_at_rank(
        hashed_df, rank, _compute_hash_histogram(hashed_df, shift), shift
    )
