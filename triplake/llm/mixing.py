"""Mix sources to target weights by hash-threshold sampling, using only DataFrame operations.

Each source is repeated for as many full passes as fit its target. To fill the remainder, a document
is sampled once more if its hash (the `ticket` column) is below the source's threshold. The
threshold comes from a histogram of sizes over the leading hash bits, in which only the bucket that
crosses the budget is refined by further bits. Documents are never sorted or shuffled, so this
scales to sources of any size.

Hashes do not depend on the budget, so the mixes of one plan are nested: a smaller mix is a subset
of every larger one, as scaling experiments require.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from triplake.functions.values import ColumnOrName
from triplake.llm.joins import pack_rows
from triplake.llm.tables import read_corpus
from triplake.operators.lookups import Lookup
from triplake.workspace import materialize, release

_SAMPLE_HASH_BITS = 60
_BUCKET_BITS = 10


def word_count(text: ColumnOrName) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast("long")


def weights_by_source(weights: Mapping[str | None, float]) -> Column:
    """Return the weight of each source, defaulting to 0 for sources not in `weights`."""
    cases = (
        when(col("source").eqNullSafe(name), weight) for name, weight in weights.items()
    )
    return coalesce(*cases, lit(0))


def cyclic_weights(*weights: float) -> Column:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return array(*map(lit, weights))[source_index % len(weights)]


def _source_join_key() -> Column:
    """Wrap the source in a struct to make it a null-safe join key."""
    return struct(col("source").cast("string").alias("source"))


def _sample_hash(seed: int) -> Column:
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "text"), 64 - _SAMPLE_HASH_BITS
    )


@dataclass(frozen=True)
class MixPlan:
    """Result of `plan_mix`: the full `passes` and hash `threshold` for each source and share."""

    sizes: DataFrame
    quotas: DataFrame
    shares: Sequence[float]
    seed: int

    def take(self, docs_df: DataFrame, share: float) -> DataFrame:
        """Return the mix: one row per sampled copy of each planned document, with all columns."""
        df = self._with_copies(
            pack_rows(
                docs_df, origin=_source_join_key(), ticket=_sample_hash(self.seed)
            ),
            share,
        )
        return df.select("row", explode(array_repeat(lit(0), "copies"))).select("row.*")

    def report(self, share: float) -> DataFrame:
        """Return each document's `size`, `copies`, their product `taken`, and its source totals."""
        sampled_size = (col("size") * col("copies")).alias("taken")
        return self._with_copies(self.sizes, share).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            sampled_size,
            "copies",
            "origin.source",
        )

    def _with_copies(self, df: DataFrame, share: float) -> DataFrame:
        if share not in self.shares:
            raise ValueError(f"The plan covers the shares {self.shares}, not {share}")
        quotas = Lookup(self.quotas.filter(col("share") == share))
        copies = col("passes") + (col("ticket") < col("threshold")).cast("int")
        return quotas.join_to(df, ["origin"]).withColumn("copies", copies.cast("int"))


def plan_mix(
    docs_df: DataFrame,
    weight: Column,
    shares: Sequence[float],
    max_repeats: int,
    size: Column | None = None,
    seed: int = 0,
) -> MixPlan:
    """Plan one mix of `docs_df` per share, where a share is a budget as a multiple of total size.

    `weight` is evaluated on a table with one row per `source` and a `source_size` column. Each
    target is capped at `max_repeats` times that size, and the excess is redistributed to the other
    sources by weight. Sources without a positive weight are excluded. `size` is a document's token
    count and defaults to the word count of its `text`.

    Documents are never split, so a source misses its rounded target by at most half a document.
    Rows with the same `doc_id` and `text` share a hash and count as one document for this bound.
    Null is treated as its own source, a null size counts as 0, and other columns are ignored. Empty
    input produces an empty mix.
    """
    size = word_count("text") if size is None else coalesce(size.cast("long"), lit(0))
    sizes_df = materialize(
        docs_df.select(
            "doc_id",
            _source_join_key().alias("origin"),
            size.alias("size"),
            _sample_hash(seed).alias("ticket"),
        )
    )
    targets_df = materialize(
        _compute_source_targets(sizes_df, weight, shares, max_repeats)
    )
    quotas_df = targets_df.join(
        _compute_hash_thresholds(sizes_df, targets_df), ["origin", "share"], "left"
    )
    return MixPlan(
        sizes_df, quotas_df.drop("budget").fillna({"threshold": 0}), tuple(shares), seed
    )


def _compute_source_targets(
    sizes_df: DataFrame, weight: Column, shares: Sequence[float], max_repeats: int
) -> DataFrame:
    """Compute each source's `target` per `share`, as full `passes` plus a remaining `budget`.

    Uses water-filling: sources reach their caps in order of cap / weight. Assuming all sources
    before a given one are capped yields a size per unit weight for the rest; the maximum is correct.
    """
    sources_df = (
        sizes_df.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source", col("origin.source"))
        .withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
        .withColumn("cap", col("source_size") * max_repeats)
        .withColumn("share", explode(lit(sorted({float(share) for share in shares}))))
    )
    share_window = Window.partitionBy("share")
    asc_window = share_window.orderBy(
        try_divide("cap", "weight").asc_nulls_last(), "origin"
    )
    capped_size = F.sum("cap").over(
        asc_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - col("cap")
    desc_window = share_window.orderBy(
        try_divide("cap", "weight").desc_nulls_first(), desc("origin")
    )
    uncapped_weight = F.sum("weight").over(
        desc_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total_budget = col("share") * F.sum("source_size").over(share_window)
    weighted_target = coalesce(
        col("weight") * F.max("level").over(share_window), lit(0.0)
    )
    return (
        sources_df.withColumn(
            "level", try_divide(total_budget - capped_size, uncapped_weight)
        )
        .withColumn("target", least(weighted_target, col("cap").cast("double")))
        .selectExpr(
            "origin",
            "share",
            "source_size",
            "target",
            "bigint(round(target)) div greatest(source_size, 1) AS passes",
            "bigint(round(target)) % greatest(source_size, 1) AS budget",
        )
    )


def _compute_hash_thresholds(sizes_df: DataFrame, targets_df: DataFrame) -> DataFrame:
    """Find the hash threshold per source and share whose sampled size is closest to `budget`."""
    full_range = {"low": lit(0), "high": lit(1 << _SAMPLE_HASH_BITS)}
    budgets_df = targets_df.filter("budget > 0").select("origin", "share", "budget")
    boundaries = Lookup(budgets_df.withColumns(full_range))
    bucket_window = Window.partitionBy("origin", "share").orderBy("low")
    for shift in range(_SAMPLE_HASH_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histogram_df = (
            boundaries.join_to(sizes_df.filter("size > 0"), ["origin"])
            .filter("ticket BETWEEN low AND high")
            .groupBy(
                "origin", "share", "budget", shiftright("ticket", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("held"),
                F.min("ticket").alias("low"),
                F.max("ticket").alias("high"),
            )
        )
        remaining = col("budget") - (F.sum("held").over(bucket_window) - col("held"))
        cutoff_df = histogram_df.withColumn("budget", remaining).filter(
            "budget >= 0 AND budget < held"
        )
        prev_boundaries = boundaries
        boundaries = Lookup(cutoff_df.drop("bucket"))
        release(prev_boundaries.table)
        if boundaries.table.filter("low < high").isEmpty():
            break
    return boundaries.table.selectExpr(
        "origin", "share", "IF(2 * budget >= held, high + 1, low) AS threshold"
    )


STANDARD_SHARE = 1.5


def plan_standard_mix(docs_df: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the word count, with weights 5, 2, 1 and at most 2 copies per document."""
    return plan_mix(docs_df, cyclic_weights(5, 2, 1), [STANDARD_SHARE], max_repeats=2)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    return plan_standard_mix(read_corpus(spark, data_dir, "documents")).report(
        STANDARD_SHARE
    )
