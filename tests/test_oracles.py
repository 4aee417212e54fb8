"""Every job with a DuckDB statement of its result matches it on the shared tables."""

import os

import pytest

from mentionflow.plans import changelog, daily, feed, graph, messages, segments, streams
from tests.conftest import data_root
from tests.oracle import assert_same

CASES = [
    (daily, "daily_top_topics", daily.DAILY_TOP_TOPICS_SQL),
    (daily, "daily_topic_counts", daily.DAILY_TOPIC_COUNTS_SQL),
    (daily, "daily_top_report", daily.DAILY_TOP_REPORT_SQL),
    (daily, "rank_daily_topics", daily.RANK_DAILY_TOPICS_SQL),
    (daily, "daily_top_topics_ranked", daily.DAILY_TOP_TOPICS_RANKED_SQL),
    (daily, "mention_total", daily.MENTION_TOTAL_SQL),
    (daily, "extract_mentions", daily.EXTRACT_MENTIONS_SQL),
    (daily, "dialect_disagreements", daily.DIALECT_DISAGREEMENTS_SQL),
    (daily, "hourly_topic_counts", daily.HOURLY_TOPIC_COUNTS_SQL),
    (daily, "segment_top_topics", daily.SEGMENT_TOP_TOPICS_SQL),
    (daily, "overall_top_topics", daily.OVERALL_TOP_TOPICS_SQL),
    (daily, "recent_top_topics", daily.RECENT_TOP_TOPICS_SQL),
    (daily, "publisher_top_topics", daily.PUBLISHER_TOP_TOPICS_SQL),
    (daily, "daily_volume_stats", daily.DAILY_VOLUME_STATS_SQL),
    (daily, "topic_lifespans", daily.TOPIC_LIFESPANS_SQL),
    (daily, "topic_day_over_day", daily.TOPIC_DAY_OVER_DAY_SQL),
    (daily, "publisher_daily_volume", daily.PUBLISHER_DAILY_VOLUME_SQL),
    (segments, "segment_landing_delay", segments.SEGMENT_LANDING_DELAY_SQL),
    (daily, "translated_share_daily", daily.TRANSLATED_SHARE_DAILY_SQL),
    (daily, "hourly_bursts", daily.HOURLY_BURSTS_SQL),
    (daily, "name_trend_forecast", daily.NAME_TREND_FORECAST_SQL),
    (daily, "late_records", daily.LATE_RECORDS_SQL),
    (daily, "duplicate_records", daily.DUPLICATE_RECORDS_SQL),
    (daily, "daily_top_topics_nested", daily.DAILY_TOP_TOPICS_NESTED_SQL),
    (daily, "parse_record_ids", daily.PARSE_RECORD_IDS_SQL),
    (messages, "updates_from_json", messages.UPDATES_FROM_JSON_SQL),
    (messages, "invalid_update_messages", messages.INVALID_UPDATE_MESSAGES_SQL),
    (messages, "apply_increments", messages.APPLY_INCREMENTS_SQL),
    (messages, "chart_histogram", messages.CHART_HISTOGRAM_SQL),
    (segments, "daily_top_topics_raw", segments.DAILY_TOP_TOPICS_RAW_SQL),
    (segments, "malformed_lines", segments.MALFORMED_LINES_SQL),
    (segments, "segment_quality_report", segments.SEGMENT_QUALITY_REPORT_SQL),
    (segments, "select_period_lines", segments.SELECT_PERIOD_LINES_SQL),
    (segments, "first_segments_lines", segments.FIRST_SEGMENTS_LINES_SQL),
    (segments, "recent_segments", segments.RECENT_SEGMENTS_SQL),
    (segments, "missing_segments", segments.MISSING_SEGMENTS_SQL),
    (segments, "undelivered_segments", segments.UNDELIVERED_SEGMENTS_SQL),
    (segments, "segment_file_names", segments.SEGMENT_FILE_NAMES_SQL),
    (segments, "spread_event_time", segments.SPREAD_EVENT_TIME_SQL),
    (changelog, "leaderboard", changelog.LEADERBOARD_SQL),
    (changelog, "leaderboard_changes", changelog.LEADERBOARD_CHANGES_SQL),
    (changelog, "snapshot_merge", changelog.SNAPSHOT_MERGE_SQL),
    (changelog, "histogram_extremes", changelog.HISTOGRAM_EXTREMES_SQL),
    (changelog, "sort_histogram", changelog.SORT_HISTOGRAM_SQL),
    (changelog, "encode_count_values", changelog.ENCODE_COUNT_VALUES_SQL),
    (feed, "mentions", feed.STREAM_MENTIONS_SQL),
    (feed, "trailing_hour_count", feed.TRAILING_HOUR_COUNT_SQL),
    (feed, "peak_hour_counts", feed.PEAK_HOUR_COUNTS_SQL),
    (feed, "window_top_names", feed.WINDOW_TOP_NAMES_SQL),
    (feed, "last_record_key", feed.LAST_RECORD_KEY_SQL),
    (feed, "late_messages", feed.LATE_MESSAGES_SQL),
    (feed, "message_time_fields", feed.MESSAGE_TIME_FIELDS_SQL),
    (feed, "mention_keys", feed.MENTION_KEYS_SQL),
    (graph, "daily_top_comentions", graph.DAILY_TOP_COMENTIONS_SQL),
    (graph, "approx_top_topics", graph.APPROX_TOP_TOPICS_SQL),
    (graph, "comention_lift", graph.COMENTION_LIFT_SQL),
]

STREAM_CASES = [
    ("stream_mentions", feed.STREAM_MENTIONS_SQL),
    ("rolling_hour_counts", streams.ROLLING_HOUR_COUNTS_SQL),
    ("trending_last_hour", streams.TRENDING_LAST_HOUR_SQL),
    ("approx_trending_names", streams.APPROX_TRENDING_NAMES_SQL),
    ("sliding_window_counts", feed.SLIDING_WINDOW_COUNTS_SQL),
    ("stream_hourly_top_topics", streams.STREAM_HOURLY_TOP_TOPICS_SQL),
    ("histogram_snapshot", streams.HISTOGRAM_SNAPSHOT_SQL),
    ("coalesce_updates_per_second", changelog.COALESCE_UPDATES_PER_SECOND_SQL),
    ("daily_counts_upsert", daily.DAILY_TOPIC_COUNTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_batch_job_matches_sql(spark, folder, module, name, sql):
    base = os.path.join(data_root(), folder)
    assert_same(getattr(module, name)(spark, base), base, sql)


@pytest.mark.parametrize("name,sql", STREAM_CASES, ids=[c[0] for c in STREAM_CASES])
def test_stream_job_matches_sql(spark, name, sql):
    base = os.path.join(data_root(), "sf0.01")
    assert_same(getattr(streams, name)(spark, base), base, sql)
