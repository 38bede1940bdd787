"""Every ready-to-run job by name, for the command line and for tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans import expression_jobs, input_jobs, point_jobs, query_jobs, remote_jobs, store_jobs, stream_jobs

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "aggregate_across_series": point_jobs.aggregate_across_series,
    "aggregate_percentiles": point_jobs.aggregate_percentiles,
    "group_by_tags": point_jobs.group_by_tags,
    "downsample": point_jobs.downsample,
    "downsample_first_last": point_jobs.downsample_first_last,
    "fill_empty_buckets": point_jobs.fill_empty_buckets,
    "assemble_series": point_jobs.assemble_series,
    "resolve_duplicate_points": point_jobs.resolve_duplicate_points,
    "linear_alignment": point_jobs.linear_alignment,
    "traffic_report": point_jobs.traffic_report,
    "host_load_profiles": point_jobs.host_load_profiles,
    "reporting_gaps": point_jobs.reporting_gaps,
    "unusual_hours": point_jobs.unusual_hours,
    "correlated_metrics": point_jobs.correlated_metrics,
    "daily_traffic_volume": point_jobs.daily_traffic_volume,
    "metric_statistics": point_jobs.metric_statistics,
    "series_catalog": point_jobs.series_catalog,
    "suggest_metrics": point_jobs.suggest_metrics,
    "suggest_tag_keys": point_jobs.suggest_tag_keys,
    "suggest_tag_values": point_jobs.suggest_tag_values,
    "value_to_double": point_jobs.value_to_double,
    "epoch_to_timestamp": point_jobs.epoch_to_timestamp,
    "series_key": point_jobs.series_key,
    "rate": point_jobs.rate,
    "relative_time_range": point_jobs.relative_time_range,
    "tag_filter": point_jobs.tag_filter,
    "literal_or_filter": point_jobs.literal_or_filter,
    "hourly_dc_power": point_jobs.hourly_dc_power,
    "approx_percentile_downsample": point_jobs.approx_percentile_downsample,
    "approx_series_count": point_jobs.approx_series_count,
    "feature_matrix": point_jobs.feature_matrix,
    "learned_series_analysis": point_jobs.learned_series_analysis,
    "build_write_payloads": point_jobs.build_write_payloads,
    "export_series_json": point_jobs.export_series_json,
    "align_operands": expression_jobs.align_operands,
    "fill_missing_operands": expression_jobs.fill_missing_operands,
    "metric_arithmetic": expression_jobs.metric_arithmetic,
    "expression_query": expression_jobs.expression_query,
    "several_expressions": expression_jobs.several_expressions,
    "collapse_expression": expression_jobs.collapse_expression,
    "series_metadata": expression_jobs.series_metadata,
    "sum_of_metrics": expression_jobs.sum_of_metrics,
    "daily_hit_ratio": expression_jobs.daily_hit_ratio,
    "compare_site_power": expression_jobs.compare_site_power,
    "series_query": query_jobs.series_query,
    "values_only": query_jobs.values_only,
    "epoch_output": query_jobs.epoch_output,
    "series_query_merged": query_jobs.series_query_merged,
    "series_query_rate": query_jobs.series_query_rate,
    "several_subqueries": query_jobs.several_subqueries,
    "query_summary": query_jobs.query_summary,
    "ingest_points": store_jobs.ingest_points,
    "ingest_points_stream": stream_jobs.ingest_points_stream,
    "streaming_downsample": stream_jobs.streaming_downsample,
    "streaming_downsample_watermark": stream_jobs.streaming_downsample_watermark,
    "quarantine_points": store_jobs.quarantine_points,
    "write_scan_roundtrip": store_jobs.write_scan_roundtrip,
    "metric_scan": store_jobs.metric_scan,
    "upsert_points": store_jobs.upsert_points,
    "store_compaction": store_jobs.store_compaction,
    "rollup_store": store_jobs.rollup_store,
    "events_to_points": input_jobs.events_to_points,
    "daily_peak_sum": input_jobs.daily_peak_sum,
    "ingest_series_uploads": input_jobs.ingest_series_uploads,
    "quarantine_uploads": input_jobs.quarantine_uploads,
    "ingest_wide_csv": input_jobs.ingest_wide_csv,
    "csv_column_types": input_jobs.csv_column_types,
    "period_label_to_timestamp": input_jobs.period_label_to_timestamp,
    "downsample_calendar": input_jobs.downsample_calendar,
    "calendar_gap_fill": input_jobs.calendar_gap_fill,
    "seasonal_adjustment": input_jobs.seasonal_adjustment,
    "decode_query_answers": input_jobs.decode_query_answers,
    "answer_stats_summary": input_jobs.answer_stats_summary,
    "merge_fetched_slices": input_jobs.merge_fetched_slices,
    "decode_expression_answers": input_jobs.decode_expression_answers,
    "collapse_expression_answers": input_jobs.collapse_expression_answers,
    "undecodable_answers": input_jobs.undecodable_answers,
    "remote_write": remote_jobs.remote_write,
    "remote_read": remote_jobs.remote_read,
    "load_csv_to_remote_store": remote_jobs.load_csv_to_remote_store,
    "remote_write_summary": input_jobs.remote_write_summary,
    "failed_batches": input_jobs.failed_batches,
}
