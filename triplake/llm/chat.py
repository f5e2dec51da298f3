"""Format chat logs for training, using only DataFrame operations.

Services log the whole conversation again after every reply, which would duplicate its early turns
in the training data. Each turn gets a rolling hash of the conversation up to that turn. A
conversation whose final hash matches a prefix of another is a snapshot of it, and is removed by
an anti-join before rendering.

Turns are grouped into parts of `turns_per_part` by a single shuffle that serves both hashing and
rendering. Only oversized conversations have more than one part. Their turn digests are first
numbered in evenly sized range bands, so no single task or row holds the whole conversation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    length,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from triplake.llm.tables import read_corpus
from triplake.operators.lookups import Lookup
from triplake.operators.ordering import with_range_bands, with_position
from triplake.workspace import materialize, release

TURNS_PER_PART = 4096

_PART_KEYS = ["conversation", "part"]


@dataclass(frozen=True)
class ChatTemplate:
    """The delimiters around a turn's role and text (ChatML by default) and the role to train on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    end_of_turn: str = "<|im_end|>"
    after_turn: str = "\n"
    trained_role: str = "assistant"


def format_chats(
    turns_df: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render the conversations in `turns_df` that are not a proper prefix of another.

    Expects `conv_id`, `turn`, `role` and `text`. Returns `conv_id`, `part`, `n_turns`, `copies`,
    `text` and `loss_spans`. Each span gives the zero-based start and end, in code points, of the
    text and end-of-turn delimiter of a turn by the trained role. Identical conversations are
    deduplicated to the smallest id and counted in `copies`.

    Conversations are compared by their ordered roles and texts, not by their turn numbers. Null
    turn numbers sort first, and ties are ordered by a content digest. Duplicate rows count once.
    A null text becomes empty, a null role becomes `unknown`, and a null id is a regular id.
    Nothing is truncated, extra columns are ignored, and empty input gives an empty result.
    """
    cleaned_df = _clean_turns(turns_df)
    indexed_df = _index_long_conversations(cleaned_df, turns_per_part)
    start_hashes = Lookup(_compute_part_start_hashes(indexed_df))
    assigned_df = _with_part(cleaned_df, indexed_df)
    release(indexed_df)

    distinct_turns = transform(
        collect_set(struct("turn", "role", "text")), _turn_sort_key
    )
    parts_df = assigned_df.groupBy(*_PART_KEYS).agg(
        sort_array(distinct_turns).alias("turns")
    )
    maximal_df = _select_maximal_parts(
        _compute_prefix_hashes(parts_df, start_hashes, turns_per_part)
    )
    return parts_df.join(maximal_df, _PART_KEYS).select(
        "conversation.conv_id",
        "part",
        size("turns").alias("n_turns"),
        "copies",
        _render_turns(template).alias("text"),
        _loss_spans(template).alias("loss_spans"),
    )


def _clean_turns(turns_df: DataFrame) -> DataFrame:
    return turns_df.selectExpr(
        "struct(conv_id) AS conversation",
        "bigint(turn) AS turn",
        "coalesce(role, 'unknown') AS role",
        "coalesce(text, '') AS text",
    )


def _hash_turn(role: Column, text: Column) -> Column:
    serialized = concat_ws(":", length(role).cast("string"), role, text)
    return substring(unhex(sha2(serialized, 256)), 1, 16).alias("digest")


def _turn_sort_key(turn: Column) -> Column:
    """Return the turn as a struct that sorts in hashing order: by turn number, then digest."""
    turn_number, role, text = (
        turn[name].alias(name) for name in ("turn", "role", "text")
    )
    return struct(turn_number, _hash_turn(turn.role, turn.text), role, text)


def _index_long_conversations(cleaned_df: DataFrame, turns_per_part: int) -> DataFrame:
    """Number the distinct turns of conversations that may need multiple parts.

    Each row has the turn's `digest`, one-based `position` and `part`, and the conversation `length`.
    """
    counts_df = cleaned_df.groupBy("conversation").count()
    oversized = Lookup(counts_df.filter(col("count") > turns_per_part))
    digests_df = cleaned_df.select(
        "conversation", "turn", _hash_turn(col("role"), col("text"))
    )
    digests_df = materialize(
        oversized.join_to(digests_df, ["conversation"], "left_semi").distinct()
    )
    banded_df = with_range_bands(digests_df, "conversation", "turn", "digest")
    numbered_df = with_position(
        banded_df, ["conversation"], col("band"), ["turn", "digest"]
    )
    indexed_df = materialize(
        numbered_df.selectExpr(
            *digests_df.columns,
            "position + 1 AS position",
            f"position div {turns_per_part:d} AS part",
            "group_size AS length",
        )
    )
    release(oversized.table, digests_df, banded_df)
    return indexed_df


def _with_part(cleaned_df: DataFrame, indexed_df: DataFrame) -> DataFrame:
    """Add `part`. Only turns beyond the first part need a lookup, and usually there are none."""
    join_key = struct("conversation", "turn", "digest").alias("identity")
    part_lookup = Lookup(indexed_df.filter("part > 0").select(join_key, "part"))
    keyed_df = cleaned_df.select("*", _hash_turn(col("role"), col("text"))).select(
        "*", join_key
    )
    return part_lookup.join_to(keyed_df, ["identity"], "left").fillna({"part": 0})


def _rolling_hash_term() -> Column:
    """Return a 96-bit hash of a turn and its position. The rolling hash is the sum of these terms."""
    return expr(
        "cast(xxhash64(position, digest) AS DECIMAL(19)) * 4294967296BD + hash(position, digest)"
    )


def _compute_part_start_hashes(indexed_df: DataFrame) -> DataFrame:
    """For each part, compute the rolling hash of all preceding parts as `before`."""
    totals_df = indexed_df.groupBy(*_PART_KEYS, "length").agg(
        F.sum(_rolling_hash_term()).alias("own")
    )
    running_total = F.sum("own").over(
        Window.partitionBy("conversation").orderBy("part")
    )
    return totals_df.select(
        *_PART_KEYS, "length", (running_total - col("own")).alias("before")
    )


def _compute_prefix_hashes(
    parts_df: DataFrame, start_hashes: Lookup, turns_per_part: int
) -> DataFrame:
    """Compute the `prefix` hash ending at each turn, and flag final turns with `is_last`."""
    digests_df = parts_df.select(*_PART_KEYS, col("turns.digest").alias("digests"))
    turns_df = (
        start_hashes.join_to(digests_df, _PART_KEYS, "left")
        .withColumn("length", coalesce("length", size("digests")))
        .select(
            *_PART_KEYS,
            "before",
            "length",
            posexplode("digests").alias("place", "digest"),
        )
        .withColumn("position", col("part") * turns_per_part + col("place") + 1)
    )
    part_window = (
        Window.partitionBy(*_PART_KEYS)
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prefix_hash = zeroifnull("before") + F.sum(_rolling_hash_term()).over(part_window)
    return turns_df.select(
        *_PART_KEYS, prefix_hash.alias("prefix"), expr("position = length AS is_last")
    )


def _select_maximal_parts(prefixes_df: DataFrame) -> DataFrame:
    """Drop snapshots and duplicates, and return the remaining part keys with their `copies` count."""
    # Both sides of the join are unique by hash, however many conversations share a prefix.
    proper_prefixes_df = prefixes_df.filter("NOT is_last").select("prefix").distinct()
    min_conversation = F.min("conversation").alias("conversation")
    maximal_df = (
        prefixes_df.filter("is_last")
        .groupBy("prefix")
        .agg(
            min_conversation,
            count("*").alias("copies"),
            F.max("part").alias("last_part"),
        )
        .join(proper_prefixes_df, "prefix", "left_anti")
    )
    return maximal_df.selectExpr(
        "conversation", "copies", "explode(sequence(0L, last_part)) AS part"
    )


def _render_turns(template: ChatTemplate) -> Column:
    def render(turn: Column) -> Column:
        header = lit(template.before_role), turn.role, lit(template.after_role)
        return concat(
            *header, turn.text, lit(template.end_of_turn + template.after_turn)
        )

    return concat_ws("", transform("turns", render))


def _loss_spans(template: ChatTemplate) -> Column:
    """Compute loss spans from lengths, so delimiters inside a turn's text cannot shift them."""

    def make_state(offset: Column, spans: Column) -> Column:
        return struct(offset.alias("at"), spans.alias("spans"))

    def update_state(acc: Column, turn: Column) -> Column:
        start = (
            acc.at + length(turn.role) + len(template.before_role + template.after_role)
        )
        end = start + length(turn.text) + len(template.end_of_turn)
        appended = array_append(
            acc.spans, struct(start.alias("start"), end.alias("end"))
        )
        spans = when(turn.role == template.trained_role, appended).otherwise(acc.spans)
        return make_state(end + len(template.after_turn), spans)

    empty_spans = array().cast("array<struct<start: bigint, end: bigint>>")
    return aggregate(
        "turns", make_state(lit(0).cast("long"), empty_spans), update_state
    ).spans


def training_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the logged conversations as ChatML, with snapshots removed."""
    return format_chats(read_corpus(spark, data_dir, "conversations"))
