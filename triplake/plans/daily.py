"""The daily job: publish the CSV deliveries, ingest the topic, consolidate the lake."""

import logging
import time
from collections.abc import Callable
from datetime import timedelta
from typing import NamedTuple, TypeVar

from pyspark.sql import DataFrame, SparkSession

from triplake.operators.filters import STANDARD_FILTER, TripFilter
from triplake.plans.consolidate import consolidate
from triplake.plans.publish import PublishReport, publish_deliveries
from triplake.sources.lake import require_outside_lake
from triplake.sources.topics import Topic
from triplake.streaming.ingest import ingest
from triplake.streaming.runner import Sink, StreamResult

log = logging.getLogger(__name__)

Outcome = TypeVar("Outcome")

RETRY_DELAY = timedelta(minutes=5)


class DailyReport(NamedTuple):
    """The result of each stage of the daily job."""

    published: PublishReport
    ingested: StreamResult
    summary: DataFrame


def run_daily_job(
    spark: SparkSession,
    deliveries: str,
    topic: Topic,
    lake: Sink,
    summary: str,
    trip_filter: TripFilter = STANDARD_FILTER,
    retry_delay: timedelta = RETRY_DELAY,
    by_header: bool = False,
) -> DailyReport:
    """Run the three stages in order. A failed stage is retried once; a second failure aborts the job.

    Every run republishes all files at `deliveries` and appends to the topic and the lake, so a
    file left there is loaded again on each run. Ingestion resumes where the previous run stopped.
    With `by_header`, columns are matched by name and unknown ones reach the lake as extra fields.
    """

    def run_stage(name: str, action: Callable[[], Outcome]) -> Outcome:
        try:
            return action()
        except Exception:
            log.exception(
                "The %s stage failed; trying once more in %s", name, retry_delay
            )
        time.sleep(retry_delay.total_seconds())
        return action()

    require_outside_lake(spark, lake.path, summary)
    published = run_stage(
        "publish", lambda: publish_deliveries(spark, deliveries, topic, by_header)
    )
    ingested = run_stage(
        "ingest",
        lambda: ingest(spark, topic, lake, trip_filter, keep_extra_fields=by_header),
    )
    consolidated = run_stage(
        "consolidate", lambda: consolidate(spark, lake.path, summary)
    )
    return DailyReport(published, ingested, consolidated)
