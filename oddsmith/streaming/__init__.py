"""Structured Streaming jobs and incremental batch jobs over landed feeds.

Every job is restartable: stream state lives in a checkpoint, batch progress in the
versions of the tables it writes.
"""

from oddsmith.streaming.market import (
    market_latest_stream_job,
    snapshot_dedup_stream_job,
    upsert_current_prices_job,
)
from oddsmith.streaming.odds import consensus_hourly_stream_job, divergence_alerts_stream_job
from oddsmith.streaming.polls import poll_intake_stream_job
from oddsmith.streaming.refresh import incremental_report_refresh_job

__all__ = [
    "consensus_hourly_stream_job",
    "divergence_alerts_stream_job",
    "incremental_report_refresh_job",
    "market_latest_stream_job",
    "poll_intake_stream_job",
    "snapshot_dedup_stream_job",
    "upsert_current_prices_job",
]
