"""Apply erasure requests to the raw table as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from meterhouse.privacy.erasure import erase_and_correct
from meterhouse.streaming import runner
from meterhouse.warehouse import Warehouse


def apply_requests(
    warehouse: Warehouse, requests: DataFrame, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Erase the users in each batch of requests and remove their rows from the published marts.

    The deletion and its erasure log entry are committed atomically, so a replayed batch finds
    nothing to delete and does not double count. Anonymized partitions are not modified.
    """
    return runner.start(
        requests, partial(erase_and_correct, warehouse), checkpoint, every
    )
