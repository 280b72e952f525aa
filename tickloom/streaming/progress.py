"""Progress logging for streaming queries."""

import logging

from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

_log = logging.getLogger(__name__)


class ProgressLogger(StreamingQueryListener):
    """Logs each batch and warns about late rows, which Spark drops silently once they are behind the watermark."""

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        _log.info("%s: started as query %s", event.name, event.id)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        batch_label = f"{progress.name}: batch {progress.batchId}"
        _log.info(
            "%s took %d ms for %d rows",
            batch_label,
            progress.batchDuration,
            progress.numInputRows,
        )
        if num_dropped := sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        ):
            _log.warning(
                "%s dropped late ticks for %d closed windows", batch_label, num_dropped
            )

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        _log.info(
            "query %s has %s", event.id, "failed" if event.exception else "stopped"
        )
