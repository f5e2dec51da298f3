"""Byte-level BPE encoding and decoding of DataFrame columns, without a shuffle."""

from base64 import b64decode
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, sha2, size

from triplake.functions.values import ColumnOrName, as_column
from triplake.llm.batches import Kernel, apply_kernel, lengths_to_offsets, sanitize_text
from triplake.llm.merge_trees import BpeEncoder, build_pair_table
from triplake.llm.tables import read_corpus
from triplake.llm.vocabularies import read_vocabulary, vocabulary_path

# Pre-tokenization pattern used to train the 50k byte-level vocabularies. Tokens never span matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
STANDARD_RANKS = "byte_bpe_50k.tiktoken"

# Bytes of text per batch slice. Each distinct pre-token is encoded once per slice.
_SLICE_BYTES = 1 << 22
# Matches code points that are unassigned in Arrow's Unicode version.
_UNASSIGNED = r"[^\p{L}\p{M}\p{N}\p{P}\p{S}\p{Z}\p{Cc}\p{Cf}\p{Co}]"


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Parse a rank file with one Base64-encoded token and its rank per line."""
    lines = (line.split() for line in content.splitlines() if line.strip())
    return {b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """BPE column functions for the rank file at `path`. Special tokens are not supported.

    All functions are row-wise, so duplicate rows, extra columns and empty DataFrames need no
    special handling.
    """

    def __init__(self, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN):
        ranks = parse_ranks(read_vocabulary(spark, path))
        self._tables = spark.sparkContext.broadcast((ranks, build_pair_table(ranks)))
        self._pattern = pattern

    def encode(self, text: ColumnOrName) -> Column:
        """Encode text of any length to token ids. Null or empty text gives an empty array.

        Each match of the pattern is encoded independently; the pattern must not contain capturing
        groups. Among pairs with the same rank, the leftmost is merged first.
        """
        tables, pattern = self._tables, self._pattern

        def make_kernel() -> Kernel:
            return _make_encoder(BpeEncoder(*tables.value), pattern)

        return apply_kernel(
            sanitize_text(text), make_kernel, "array<int>", _SLICE_BYTES
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode `ids` to bytes, or to null if the array is null or has a null or unknown id."""
        tables = self._tables
        return apply_kernel(
            as_column(ids), lambda: _make_decoder(tables.value[0]), "binary"
        )

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return a struct of the text's `token_ids` and the bytes `decoded` from them.

        Equivalent to `encode` followed by `decode`, but uses one Python worker per task, not two.
        """
        tables, pattern = self._tables, self._pattern

        def make_kernel() -> Kernel:
            encode = _make_encoder(BpeEncoder(*tables.value), pattern)
            decode = _make_decoder(tables.value[0])

            def encode_and_decode(texts: pa.Array) -> pa.Array:
                ids = encode(texts)
                return pa.StructArray.from_arrays(
                    [ids, decode(ids)], ["token_ids", "decoded"]
                )

            return encode_and_decode

        schema = "token_ids array<int>, decoded binary"
        return apply_kernel(sanitize_text(text), make_kernel, schema, _SLICE_BYTES)


def _make_splitter(pattern: str) -> Callable[[pa.Array], Iterator[list[str]]]:
    """Build a pre-tokenizer that yields the matches of `pattern` in each text.

    The `regex` package is faster, but it classifies as letters or digits some newer Unicode
    characters that tokenizer libraries do not recognise yet. Texts containing newer characters
    fall back to `tokenizers`.
    """
    fast_splitter = regex.compile(pattern)
    fallback_splitter = tokenizers.pre_tokenizers.Split(
        tokenizers.Regex(pattern), "removed", invert=True
    )

    def split(texts: pa.Array) -> Iterator[list[str]]:
        unassigned_mask = pc.match_substring_regex(texts, _UNASSIGNED)
        for text, has_unassigned in zip(texts.to_pylist(), unassigned_mask.to_pylist()):
            if has_unassigned:
                yield [
                    pretoken for pretoken, _ in fallback_splitter.pre_tokenize_str(text)
                ]
            else:
                yield fast_splitter.findall(text, concurrent=False)

    return split


def _make_encoder(encoder: BpeEncoder, pattern: str) -> Kernel:
    split = _make_splitter(pattern)

    def encode(texts: pa.Array) -> pa.Array:
        pretoken_to_id = defaultdict(count().__next__)
        ids_per_text = [
            np.fromiter(map(pretoken_to_id.__getitem__, pretokens), np.int32)
            for pretokens in split(texts)
        ]
        encoded = encoder.encode(
            [pretoken.encode() for pretoken in pretoken_to_id]
        ).take(np.concatenate(ids_per_text))
        text_offsets = lengths_to_offsets([len(ids) for ids in ids_per_text])
        return pa.ListArray.from_arrays(
            encoded.offsets.take(text_offsets), encoded.values
        )

    return encode


def _make_decoder(ranks: Mapping[bytes, int]) -> Kernel:
    id_to_token = {rank: token for token, rank in ranks.items()}
    unknown_id = max(id_to_token) + 1
    vocabulary = pa.array(map(id_to_token.get, range(unknown_id + 1)), pa.binary())

    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = vocabulary.take(
            np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        )
        offsets = lengths_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=id_lists.is_null()), b""
        )

    return decode


def encode_documents(docs_df: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Add `token_ids`, `n_tokens` and `lossless`, replacing existing columns with those names.

    `lossless` is true if the ids decode back to `text`. Characters the pattern skips are dropped.
    """
    round_trip = col("token_ids")
    return docs_df.withColumn("token_ids", codec.round_trip("text")).withColumns(
        {
            "token_ids": round_trip.token_ids,
            "n_tokens": size(round_trip.token_ids).cast("long"),
            "lossless": round_trip.decoded == sanitize_text("text").cast("binary"),
        }
    )


def document_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec(spark, vocabulary_path(STANDARD_RANKS))
    docs_df = read_corpus(spark, data_dir, "documents")
    ids_string = concat_ws(" ", col("trip.token_ids").cast("array<string>"))
    return docs_df.select("doc_id", codec.round_trip("text").alias("trip")).select(
        "doc_id",
        size("trip.token_ids").cast("long").alias("n_tokens"),
        sha2(ids_string, 256).alias("ids_sha256"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
    )
