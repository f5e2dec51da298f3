"""Streaming inference on trips with a saved fare model."""

from pyspark.sql import DataFrame, SparkSession

from triplake.functions.geo import DROPOFF
from triplake.models.fare_model import FareModel, predict_fares, train_fare_model
from triplake.operators.filters import filter_city_trips
from triplake.operators.messages import select_trip_schema
from triplake.sources.tables import read_table
from triplake.sources.topics import Topic, recorded_topic
from triplake.streaming.ingest import trip_stream
from triplake.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    Sink,
    StreamResult,
    append_stream,
)
from triplake.workspace import scratch_folder


def score_fares(
    spark: SparkSession,
    topic: Topic,
    model_path: str,
    sink: Sink,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> StreamResult:
    """Write the predicted fare and the reported fare, if any, for every city trip in `topic`."""
    trips = filter_city_trips(
        trip_stream(spark, topic, pace, select_trip_schema("fare_amount", *DROPOFF))
    )
    predictions = predict_fares(FareModel.load(spark, model_path), trips)
    return append_stream(
        predictions.select("topic_offset", "fare_amount", "predicted_fare"), sink, pace
    )


def stream_fare_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fare model on the lake and return its predictions for the topic's city trips."""
    model_path = scratch_folder(spark, "fare-model")
    train_fare_model(read_table(spark, data_dir, "lake_trips"), model_path)
    sink = Sink.scratch(spark, "scored-trips")
    return score_fares(spark, recorded_topic(data_dir), model_path, sink).read()
