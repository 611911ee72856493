"""Running streaming queries to completion and back."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, name: str | None = None) -> StreamingQuery:
    """Start `writer` with an available-now trigger and wait for it to finish.

    The query reads everything its sources hold at start, in as many
    micro-batches as their rate limits require, commits each, then stops. A
    failure is raised to the caller as `StreamingQueryException`.
    """
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
