"""Starting streams and waiting for those that end."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

ProcessBatch = Callable[[DataFrame, int], None]


def start(
    stream: DataFrame,
    process: ProcessBatch,
    checkpoint: str,
    trigger_seconds: int | None = None,
    available_now: bool = False,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start ``process`` on every micro-batch, with progress saved under ``checkpoint``.

    ``available_now`` processes what is available and stops; otherwise a
    micro-batch starts every ``trigger_seconds``.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{int(trigger_seconds)} seconds")
    return writer.start()


def finish(query: StreamingQuery) -> None:
    """Wait for a stream that ends by itself; its error, if any, is raised."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
