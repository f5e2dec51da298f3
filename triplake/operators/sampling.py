"""Deterministic sampling with exact sample sizes."""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    isnull,
    least,
    lit,
    sequence,
    shiftright,
    sqrt,
    xxhash64,
)

from triplake.functions.values import total
from triplake.operators.lookups import Lookup, join_lookup
from triplake.operators.ordering import with_position
from triplake.workspace import materialize, materialize_with_metrics, observe

_COPIES_PER_CHUNK = 10_000
_HASH_BAND_BITS = 16
_DIGEST_COLUMNS = ["_high", "_low"]

# The pre-filtered shortlist is expected to exceed a stratum's quota by this many standard deviations.
SHORTLIST_MARGIN = 6.0


def number_duplicates(df: DataFrame) -> DataFrame:
    """Add a zero-based `copy` index to duplicate rows, independent of input order and partitioning.

    Duplicates are counted and then exploded back into rows. Large groups are split into chunks
    and exploded across multiple tasks.
    """
    counts = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    copies = col("copies")
    chunk_start = col("first")
    chunk_starts = sequence(lit(0), copies - 1, lit(_COPIES_PER_CHUNK))
    small_groups = counts.filter(copies <= _COPIES_PER_CHUNK).withColumn(
        "first", lit(0)
    )
    large_groups = (
        counts.filter(copies > _COPIES_PER_CHUNK)
        .withColumn("first", explode(chunk_starts))
        .repartition(
            df.sparkSession.sparkContext.defaultParallelism, *df.columns, "first"
        )
    )
    copy_indices = sequence(
        chunk_start, least(chunk_start + _COPIES_PER_CHUNK, copies) - 1
    )
    return small_groups.union(large_groups).select(
        *df.columns, explode(copy_indices).alias("copy")
    )


def stratified_sample(
    df: DataFrame, strata: Sequence[str], fraction: float, seed: int, size_column: str
) -> DataFrame:
    """Sample exactly `fraction` of each stratum, rounded up, with the stratum size in `size_column`.

    Rows are ranked by a hash of the seed and their content, and the lowest hashes are selected, so
    the same input and seed always give the same sample. Duplicate rows are sampled independently.

    Ranking uses 128-bit digests, and full rows are fetched only for the selected digests. Only a
    shortlist of low hashes is materialized and sorted. If it is too small to fill every quota,
    sampling is retried with all rows.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"The share must be above 0 and at most 1, not {fraction}")
    # Use integer arithmetic: in floating point, 7% of 100 is slightly over 7 and would round up to 8.
    numerator, denominator = (
        Fraction(fraction).limit_denominator(1_000_000).as_integer_ratio()
    )
    quotas = df.groupBy(*strata).agg(
        count("*").alias(size_column),
        expr(
            f"greatest((count(*) * {numerator} + {denominator - 1}) div {denominator}, 1) AS quota"
        ),
    )
    quotas, quota_observation = observe(quotas, rows=total("quota"))
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = [*df.columns, *map(isnull, df.columns)]
    hashed = df.withColumns(
        {name: xxhash64(lit(name), *hash_inputs) for name in _DIGEST_COLUMNS}
    )
    candidates = number_duplicates(hashed.select(*strata, *_DIGEST_COLUMNS))
    sort_key = xxhash64(lit(seed), "copy", *_DIGEST_COLUMNS)
    keyed = Lookup(quotas).join_to(candidates, strata).withColumn("ticket", sort_key)

    quota = col("quota")
    expected_position = (col("ticket") / 2.0**64 + 0.5) * col(size_column)
    band = shiftright("ticket", 64 - _HASH_BAND_BITS)
    for margin in (SHORTLIST_MARGIN, math.inf):
        shortlist = keyed.filter(
            expected_position <= quota + margin * (sqrt(quota) + margin)
        )
        ranked = with_position(
            materialize(shortlist), strata, band, ["ticket", *_DIGEST_COLUMNS]
        )
        sampled = ranked.filter(col("position") < quota).select(
            *_DIGEST_COLUMNS, size_column
        )
        sampled, sample_metrics = materialize_with_metrics(sampled, rows=count("*"))
        if sample_metrics == quota_observation.get:
            break
    matched = join_lookup(
        hashed,
        sampled.select(*_DIGEST_COLUMNS).distinct(),
        _DIGEST_COLUMNS,
        "left_semi",
    )
    return sampled.join(matched.distinct(), _DIGEST_COLUMNS).select(
        *df.columns, size_column
    )
