"""Kafka and file-based implementations of the trip topic.

Every implementation returns `topic_offset`, `sent_at` and `payload`. Partitioned topics add
`topic_partition` and `partition_offset`. Their `topic_offset` is only a unique identifier; use
`message_order_key` to order messages.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import ClassVar
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from triplake.functions.times import from_epoch_micros
from triplake.schema import MESSAGE, PARTITIONED_MESSAGE
from triplake.sources import files
from triplake.sources.tables import table_path

# Number of low bits of `topic_offset` that hold the partition offset. The rest hold the partition.
_OFFSET_BITS = 46
# By default Spark skips files over a week older than the newest, which can miss restored files.
_ANY_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Topic(ABC):
    """A log of keyless messages.

    `disorder` is the maximum out-of-orderness: how far a message's `sent_at` may lag behind that of
    previously read messages. Windowed jobs derive a watermark from it to evict old state. None
    means there is no ordering guarantee, so those jobs keep every window open.
    """

    has_offsets: ClassVar[bool] = True
    disorder: timedelta | None = field(default=None, kw_only=True)

    @abstractmethod
    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages currently in the topic as a batch."""

    @abstractmethod
    def subscribe(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        """Read the topic as a stream, starting from the earliest message.

        `batch_size` limits each micro-batch: in messages for Kafka, in files otherwise.
        """

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's `payload`. Block until all are delivered and raise on failure."""
        raise TypeError(f"{type(self).__name__} is read-only")

    def require_offsets(self) -> None:
        """Raise ValueError if the topic has no offsets to identify and order its messages."""
        if not self.has_offsets:
            raise ValueError(f"This job needs message offsets, and {self} has none")


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic. Requires Spark's Kafka connector on the classpath.

    Supports any number of partitions, including ones added later. `options` are passed to the
    connector.
    """

    servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, spark: SparkSession) -> DataFrame:
        return self.to_messages(
            spark.read.format("kafka").options(**self.source_options()).load()
        )

    def subscribe(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(
            **self.source_options(batch_size)
        )
        return self.to_messages(reader.load())

    def publish(self, messages: DataFrame) -> None:
        values = messages.select(col("payload").alias("value"))
        values.write.format("kafka").options(**self.sink_options()).mode(
            "append"
        ).save()

    def source_options(self, batch_size: int | None = None) -> dict[str, str]:
        """Return the connector options for reading."""
        rate_limit = (
            {} if batch_size is None else {"maxOffsetsPerTrigger": str(batch_size)}
        )
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **rate_limit,
            **self.options,
        }

    def sink_options(self) -> dict[str, str]:
        """Return the connector options for writing."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            **self.options,
        }

    def to_messages(self, records: DataFrame) -> DataFrame:
        """Convert Kafka `records` to the common message schema."""
        messages = records.select(
            col("partition").alias("topic_partition"),
            col("offset").alias("partition_offset"),
            from_epoch_micros(unix_micros("timestamp")).alias("sent_at"),
            col("value").cast("string").alias("payload"),
        )
        return _with_topic_offset(messages)


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A directory of JSON Lines files with no offsets. `sent_at` is the file modification time."""

    has_offsets: ClassVar[bool] = False
    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark.read)

    def subscribe(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        return self._load(_file_stream_reader(spark, batch_size))

    def publish(self, messages: DataFrame) -> None:
        messages.select("payload").write.mode("append").text(self.path)

    def _load(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.text(self.path).select(
            lit(None).cast("long").alias("topic_offset"),
            from_epoch_micros(unix_micros("_metadata.file_modification_time")).alias(
                "sent_at"
            ),
            col("value").alias("payload"),
        )


@dataclass(frozen=True)
class LogTopic(Topic):
    """A topic recorded with offsets and send times in a Parquet file or growing directory."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(MESSAGE).parquet(self.path)

    def subscribe(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        return stream_parquet(spark, self.path, MESSAGE, batch_size)


@dataclass(frozen=True)
class PartitionedLogTopic(Topic):
    """A partitioned topic recorded in Parquet, like a `LogTopic`."""

    path: str

    def read(self, spark: SparkSession) -> DataFrame:
        return _with_topic_offset(
            spark.read.schema(PARTITIONED_MESSAGE).parquet(self.path)
        )

    def subscribe(
        self, spark: SparkSession, batch_size: int | None = None
    ) -> DataFrame:
        return _with_topic_offset(
            stream_parquet(spark, self.path, PARTITIONED_MESSAGE, batch_size)
        )


def _with_topic_offset(messages: DataFrame) -> DataFrame:
    offset = col("topic_partition").cast("long") * 2**_OFFSET_BITS + col(
        "partition_offset"
    )
    return messages.select(offset.alias("topic_offset"), "*")


_LOG_TOPIC_TYPES = {"log": LogTopic, "partitioned-log": PartitionedLogTopic}


def topic_at(uri: str) -> Topic:
    """Create a topic from a URI or a directory path.

    Supported URIs are `kafka://SERVERS/NAME`, `log:PATH` and `partitioned-log:PATH`. Unlike a
    directory path, each accepts `?disorder=SECONDS`. Other query parameters of a Kafka URI are
    passed to the connector.
    """
    scheme = uri.partition(":")[0] if ":" in uri else None
    if scheme not in ("kafka", *_LOG_TOPIC_TYPES):
        return FolderTopic(uri)
    base_uri, _, query = uri.partition("?")
    options, topic_kwargs = dict(parse_qsl(query)), {}
    if seconds := options.pop("disorder", None):
        topic_kwargs["disorder"] = (
            None if seconds == "none" else timedelta(seconds=float(seconds))
        )
    if scheme in _LOG_TOPIC_TYPES:
        return _LOG_TOPIC_TYPES[scheme](base_uri.partition(":")[2], **topic_kwargs)
    servers, _, name = base_uri.removeprefix("kafka://").partition("/")
    return KafkaTopic(servers, name, options, **topic_kwargs)


def recorded_topic(data_dir: str) -> LogTopic:
    """Return the topic recorded in `data_dir`, which has no ordering guarantee."""
    return LogTopic(table_path(data_dir, "trip_messages"))


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, batch_size: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory, reading at most `batch_size` files per micro-batch."""
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so express a single file as a glob.
        parent_dir, separator, filename = path.rpartition("/")
        path = f"{parent_dir}{separator}{{{filename}}}"
    return _file_stream_reader(spark, batch_size).schema(schema).parquet(path)


def _file_stream_reader(
    spark: SparkSession, batch_size: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("maxFileAge", _ANY_FILE_AGE)
    return (
        reader
        if batch_size is None
        else reader.option("maxFilesPerTrigger", batch_size)
    )
