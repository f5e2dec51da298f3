"""Registry of built-in queries. Each takes a session and a data directory and returns a DataFrame.

Queries never modify the data directory. Any output is written to the shared working directory.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from triplake.analytics import (
    cells,
    drift,
    fares,
    nearby_trips,
    network,
    sketches,
    timeline,
    zones,
)
from triplake.models import (
    anomalies,
    clusters,
    dropoffs,
    fare_curves,
    fare_model,
    forecast,
)
from triplake.plans import (
    consolidate,
    extracts,
    history,
    maintenance,
    publish,
    rewrites,
    steps,
)
from triplake.quality import deliveries, double_records, lake, repairs, topic
from triplake.streaming import (
    delivery_match,
    demand,
    fanout,
    ingest,
    monitors,
    scoring,
    trip_state,
)

Query = Callable[[SparkSession, str], DataFrame]

_ALL_QUERIES = (
    # Batch jobs and the individual steps of the daily job.
    consolidate.batch_consolidate,
    consolidate.summary_incremental_merge,
    extracts.lake_csv_export,
    extracts.lake_range_scan,
    extracts.stratified_working_set,
    extracts.working_set_extract,
    history.trip_version_history,
    maintenance.archive_import,
    maintenance.lake_backfill,
    maintenance.lake_erase_keys,
    maintenance.lake_retention,
    maintenance.lake_upsert,
    publish.lake_replay_to_topic,
    publish.topic_publish,
    rewrites.archive_to_millis,
    rewrites.lake_compact,
    rewrites.lake_deduplicate,
    steps.csv_export,
    steps.daily_passenger_stats,
    steps.date_parts,
    steps.drop_null_pickup,
    steps.fill_missing,
    steps.filter_bbox,
    steps.filter_date_range,
    steps.filter_trips,
    steps.head_sample,
    steps.json_decode,
    steps.json_encode,
    steps.lake_projection,
    steps.lake_write,
    steps.parquet_scan,
    steps.parse_instant,
    steps.parse_wall_clock,
    steps.pickup_date,
    steps.timestamp_to_millis,
    # Streaming jobs.
    delivery_match.stream_delivery_match,
    demand.stream_busy_spells,
    demand.stream_sliding_demand,
    demand.stream_surge_alerts,
    demand.stream_zone_hourly,
    fanout.stream_filter_fanout,
    ingest.message_quarantine,
    ingest.stream_drain,
    ingest.stream_ingest,
    ingest.stream_ingest_by_place,
    ingest.stream_ingest_extra_fields,
    ingest.topic_subscribe,
    monitors.stream_daily_summary,
    monitors.stream_late_arrivals,
    scoring.stream_fare_scoring,
    trip_state.stream_deduplicate,
    trip_state.stream_latest_trip_state,
    # Data quality checks and repairs.
    deliveries.csv_delivery_report,
    deliveries.pickup_time_parse,
    deliveries.zero_fill_impact,
    double_records.double_recorded_trips,
    lake.lake_folder_audit,
    lake.pickup_outages,
    lake.repeat_impact,
    lake.trip_column_profile,
    lake.trip_quality_split,
    repairs.coordinate_repair,
    repairs.fare_gap_estimates,
    topic.filter_rule_impact,
    topic.message_field_census,
    topic.topic_disorder,
    topic.topic_lake_reconcile,
    # Reports.
    cells.cell_daily_stats,
    cells.cell_net_flow,
    cells.hotspot_regions,
    cells.top_routes_per_month,
    drift.monthly_distribution_drift,
    fares.fare_by_distance_band,
    fares.monthly_fare_percentiles,
    fares.route_fare_outliers,
    fares.tariff_fare_check,
    nearby_trips.shareable_trips,
    nearby_trips.trip_recent_demand,
    network.cell_flow_rank,
    network.cheapest_fare_paths,
    network.flow_communities,
    sketches.approx_distinct_trips,
    sketches.approx_fare_quantiles,
    sketches.approx_frequent_pickup_points,
    sketches.approx_seen_keys,
    timeline.calendar_rollup,
    timeline.daily_trend,
    timeline.daily_volume_anomalies,
    timeline.local_hour_of_week_profile,
    timeline.passenger_mix_by_month,
    zones.event_window_trips,
    zones.nearest_stand_pickups,
    zones.zone_daily_stats,
    zones.zone_flow_matrix,
    zones.zone_outline_pickups,
    # Models.
    anomalies.trip_anomaly_scores,
    clusters.pickup_clusters,
    dropoffs.dropoff_prediction,
    fare_curves.fare_linear_model,
    fare_curves.fare_model_selection,
    fare_model.fare_prediction,
    forecast.demand_forecast,
)

QUERIES: dict[str, Query] = {query.__name__: query for query in _ALL_QUERIES}
