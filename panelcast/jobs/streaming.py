"""Streaming ingestion job."""

from __future__ import annotations

from panelcast.session import work_path
from panelcast.streaming import bar_stream


def bar_stream_ingest(spark, data_dir, out_dir: str | None = None):
    """Ingest bar files as a stream (first arrival per instrument and time, restart-safe) and return the clean table."""
    out_dir = out_dir or work_path(spark, "bar_stream")
    q = bar_stream.start(spark, f"{data_dir}/price_bars.parquet", out_dir)
    q.awaitTermination()
    return bar_stream.read_clean(spark, out_dir)
