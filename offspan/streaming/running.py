"""Start a streaming query that either processes the available input and stops, or runs indefinitely."""

from __future__ import annotations

import math
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

_POLL_SECONDS = 1


def create_stream_writer(
    stream_df: DataFrame, checkpoint_dir: str, every_seconds: int | None
) -> DataStreamWriter:
    """Create a writer with a ``processingTime`` trigger, or ``availableNow`` if ``every_seconds`` is None."""
    writer = stream_df.writeStream.option("checkpointLocation", checkpoint_dir)
    if every_seconds is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{every_seconds} seconds")


class RunningStream:
    """A running ``foreachBatch`` query that re-raises the original exception when its handler fails.

    ``flush`` emits the handler's buffered output and is called at the end of ``wait``, ``catch_up`` and ``stop``.
    During ``wait``, it is also called once no input has arrived for ``idle_seconds``.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        handler: Callable[[DataFrame, int], None],
        checkpoint_dir: str,
        every_seconds: int | None,
        flush: Callable[[], None] = lambda: None,
        idle_seconds: float = math.inf,
    ) -> None:
        self._handler = handler
        self._flush_held = flush
        self._idle_seconds = idle_seconds
        self._last_input = time.monotonic()
        self._turn = threading.Lock()
        self._failure: Exception | None = None
        self.query = (
            create_stream_writer(stream_df, checkpoint_dir, every_seconds)
            .foreachBatch(self._handle)
            .start()
        )

    def wait(self) -> None:
        """Block until the query terminates."""
        with self._own_failure():
            while not self.query.awaitTermination(_POLL_SECONDS):
                self._flush(self._idle_seconds)
        self._flush()

    def catch_up(self) -> None:
        """Block until all available input has been processed."""
        with self._own_failure():
            self.query.processAllAvailable()
        self._flush()

    def stop(self) -> None:
        self.query.stop()
        self._flush()

    def _flush(self, min_idle_seconds: float = 0) -> None:
        with self._turn:
            if (
                self._failure is None
                and time.monotonic() - self._last_input >= min_idle_seconds
            ):
                self._flush_held()

    def _handle(self, batch_df: DataFrame, trigger: int) -> None:
        with self._turn:
            try:
                self._handler(batch_df, trigger)
            except Exception as exc:
                self._failure = exc
                raise
            self._last_input = time.monotonic()

    @contextmanager
    def _own_failure(self) -> Iterator[None]:
        try:
            yield
        except StreamingQueryException:
            if self._failure is None:
                raise
            raise self._failure from None
