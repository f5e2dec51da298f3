"""From raw documents to token ids: keep good text, drop toxic and repeated text, mix and encode.

Each stage consumes the output of the previous stage. All stages except the last preserve the input
schema, so any of them can be run independently or skipped.

Every stage treats null text as empty, processes text without truncation, and treats nulls in other
columns as regular values. Extra columns pass through regardless of their names, and empty input
produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from triplake.llm import bpe, mixing, quality, simhash, toxicity
from triplake.llm.tables import LabelTask, read_corpus
from triplake.llm.vocabularies import vocabulary_path
from triplake.workspace import materialize, release


def _training_data(
    spark: SparkSession, sf_dir: str, task: LabelTask
) -> tuple[DataFrame, ...]:
    """Load training documents and labels from `sf_dir`, as the labels refer to those documents."""
    return read_corpus(spark, sf_dir, "documents"), task.training_labels(spark, sf_dir)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Documents scoring exactly at the threshold are kept. Empty texts are also scored, and
    duplicates are kept or dropped together.
    """
    model = quality.train_quality_model(*_training_data(spark, sf_dir, quality.QUALITY))
    return quality.drop_low_quality(docs, model, quality.QUALITY.threshold)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents in which the RNN classifier detects a toxic passage.

    Documents scoring exactly at the threshold are dropped. Empty texts are also scored, and
    duplicates are kept or dropped together.
    """
    model = toxicity.fit_toxicity_model(
        *_training_data(spark, sf_dir, toxicity.TOXICITY)
    )
    return toxicity.drop_toxic(docs, model, toxicity.TOXICITY.threshold)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each SimHash cluster.

    Identical rows are deduplicated, and all texts without words form a single cluster.
    """
    return simhash.drop_near_duplicates(
        docs, simhash.SHINGLE_WORDS, simhash.MAX_BIT_DISTANCE
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times according to its source weight.

    Null is treated as a separate source. Upsampled copies keep their id, and identical rows are
    sampled the same number of times.
    """
    return mixing.plan_standard_mix(docs).take(docs, mixing.STANDARD_SHARE)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its byte-level BPE `token_ids` and check that it round-trips.

    Empty text yields no ids. All rows are kept; existing `n_tokens` and `lossless` columns are
    overwritten.
    """
    codec = bpe.BytePairCodec(spark, vocabulary_path(bpe.STANDARD_RANKS))
    return bpe.encode_documents(docs, codec).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply `STAGES` in order to the documents in a data directory.

    Each stage's output is materialized as Parquet in the shared directory, so losing an executor
    only reruns a few tasks of one stage. Each output is released once the next has been written.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline in its own SparkSession, via `python` or `spark-submit`."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--data", required=True, help="folder with the documents and their labels"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet table for the token ids"
    )
    args = parser.parse_args()
    builder = SparkSession.builder.appName("corpus-pipeline").config(
        "spark.ui.enabled", "false"
    )
    with builder.getOrCreate() as spark:
        encoded_df = run(spark, args.data)
        encoded_df.write.parquet(args.output)
        release(encoded_df)


if __name__ == "__main__":
    main()
