"""Helpers for reading corpus tables and splitting their labels into training and test sets."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from triplake.sources.tables import table_path


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table: `documents`, `labels`, `embeddings`, `pages` or `conversations`."""
    return spark.read.parquet(table_path(data_dir, table_name))


class LabelTask(NamedTuple):
    """A classification task's label column, holdout split and decision threshold."""

    label: str
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        """Return whether the row's `doc_id` is in the held-out fold."""
        return crc32(col("doc_id").cast("string")) % self.folds == self.held_out_fold

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Return `doc_id` and `label` for documents outside the held-out fold."""
        labels_df = read_corpus(spark, data_dir, "labels").filter(~self.held_out())
        return labels_df.select("doc_id", col(self.label).alias("label"))

    def report(self, scores_df: DataFrame) -> DataFrame:
        """Return each `doc_id` and `score` with its held-out flag and predicted label."""
        predicted = (col("score") >= self.threshold).cast("int").alias("predicted")
        return scores_df.select(
            "doc_id", self.held_out().alias("held_out"), "score", predicted
        )
