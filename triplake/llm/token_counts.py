"""Token counting, cached by content hash to avoid re-encoding text with the same tokenizer.

The cache is an append-only Parquet table of `(tokenizer, digest, n_tokens)`. `tokenizer` is a hash
of the vocabulary file and the tokenizer library's name and version, so changing either invalidates
the cache and prevents stale counts.
"""

import hashlib
from collections.abc import Callable
from importlib.metadata import version
from pathlib import PurePosixPath

import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, first, lit, octet_length, sha2, unhex
from pyspark.sql.types import BinaryType, LongType, StringType

from triplake.llm.batches import Kernel, apply_kernel, sanitize_text
from triplake.llm.joins import join_spread
from triplake.llm.tables import read_corpus
from triplake.llm.vocabularies import read_vocabulary, vocabulary_path
from triplake.schema import build_schema
from triplake.sources.parquet import read_if_written
from triplake.workspace import (
    materialize,
    materialize_with_metrics,
    release,
    scratch_folder,
)

CACHE_SCHEMA = build_schema(
    digest=BinaryType(), n_tokens=LongType(), tokenizer=StringType()
)
CONTEXT_LENGTH = 4096

# Keep batches small because the tokenizer libraries return a Python object per token.
_SLICE_BYTES = 1 << 19


def _make_sentencepiece_counter(model: bytes) -> Kernel:
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)

    def count_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(len, processor.encode(texts.to_pylist(), num_threads=1)), pa.int64()
        )

    return count_batch


def _make_tokenizers_counter(model: bytes) -> Kernel:
    tokenizer = tokenizers.Tokenizer.from_buffer(model)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_batch(texts: pa.Array) -> pa.Array:
        encoded = (
            tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_pylist()
        )
        return pa.array(map(len, encoded), pa.int64())

    return count_batch


_TOKENIZER_BACKENDS = {
    ".model": ("sentencepiece", _make_sentencepiece_counter),
    ".json": ("tokenizers", _make_tokenizers_counter),
}


class TokenCounter:
    """Counts tokens using a `.model` or `.json` tokenizer file, without adding special tokens."""

    def __init__(self, spark: SparkSession, path: str):
        suffix = PurePosixPath(path).suffix
        if suffix not in _TOKENIZER_BACKENDS:
            raise ValueError(f"{path} is not a {' or '.join(_TOKENIZER_BACKENDS)} file")
        library, self._load = _TOKENIZER_BACKENDS[suffix]
        model = read_vocabulary(spark, path)
        self.version = hashlib.sha256(
            f"{library} {version(library)} ".encode() + model
        ).hexdigest()
        self._model = spark.sparkContext.broadcast(model)

    def count(self, text: Column) -> Column:
        """Return the number of tokens in `text`, which must not be null."""
        load, model = self._load, self._model
        return apply_kernel(text, lambda: load(model.value), "long", _SLICE_BYTES)


def count_tokens(
    docs_df: DataFrame,
    counter: TokenCounter,
    cache_path: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, appending new counts to the cache.

    `text` is hashed and counted after applying `normalise`, with nulls treated as empty and invalid
    UTF-8 repaired. Texts that normalise to the same value share a cache entry. Empty text has zero
    tokens and long text is never truncated. Duplicate rows and rows with null IDs are preserved.
    Extra columns are ignored. Empty input returns an empty DataFrame.

    Only digests are joined against the cache. Texts are rescanned only if there are cache misses,
    and are deduplicated map-side before the shuffle. Failed or concurrent runs can at worst write
    duplicate cache entries, which is harmless.
    """
    content = sanitize_text(normalise(sanitize_text("text")))
    digest = unhex(sha2("content", 256)).alias("digest")
    contents_df = docs_df.select("doc_id", content.alias("content"))
    n_bytes = octet_length("content").cast("long").alias("n_bytes")
    hashed_df = materialize(contents_df.select("doc_id", n_bytes, digest))

    def read_cache() -> DataFrame:
        cache_df = read_if_written(docs_df.sparkSession, cache_path, CACHE_SCHEMA)
        return cache_df.filter(col("tokenizer") == counter.version)

    lookup_keys_df = hashed_df.select("digest").distinct()
    misses_df, metrics = materialize_with_metrics(
        lookup_keys_df.join(read_cache(), "digest", "left_anti"), misses=F.count("*")
    )
    if metrics["misses"]:
        distinct_df = contents_df.groupBy(digest).agg(first("content").alias("content"))
        new_entries_df = distinct_df.join(misses_df, "digest", "left_semi").select(
            "digest",
            counter.count(col("content")).alias("n_tokens"),
            lit(counter.version).alias("tokenizer"),
        )
        new_entries_df.write.mode("append").partitionBy("tokenizer").parquet(cache_path)
    release(misses_df)

    counts_df = read_cache().groupBy("digest").agg(F.min("n_tokens").alias("n_tokens"))
    return join_spread(hashed_df, counts_df, "digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document using a fresh cache, flagging those over the context length."""
    counter = TokenCounter(spark, vocabulary_path("piece_bpe_32k.model"))
    docs_df = read_corpus(spark, data_dir, "documents")
    counts_df = count_tokens(docs_df, counter, scratch_folder(spark, "token-cache"))
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_LENGTH)
