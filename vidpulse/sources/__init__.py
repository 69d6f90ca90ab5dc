"""Reading landed API responses and stored tables, and writing tables back."""

from vidpulse.sources.tables import (
    landed_tables,
    read_channel_responses,
    read_search_responses,
    read_statistics_responses,
    read_subscriber_log,
    read_video_stats,
    read_watchlist,
    scan_table,
)
from vidpulse.sources.responses import (
    channel_rows,
    combine_batches,
    first_channel_item,
    parse_responses,
    read_channels,
    read_video_search,
    read_video_statistics,
    search_items,
    search_hits,
    statistics_items,
)
from vidpulse.sources.sinks import append_rows, materialize_query, replace_staging

__all__ = [
    "append_rows",
    "channel_rows",
    "combine_batches",
    "first_channel_item",
    "landed_tables",
    "materialize_query",
    "parse_responses",
    "read_channel_responses",
    "read_channels",
    "read_search_responses",
    "read_statistics_responses",
    "read_subscriber_log",
    "read_video_search",
    "read_video_statistics",
    "read_video_stats",
    "read_watchlist",
    "replace_staging",
    "scan_table",
    "search_hits",
    "search_items",
    "statistics_items",
]
