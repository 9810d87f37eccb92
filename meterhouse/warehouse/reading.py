"""Consistent reads from a separate application while the tables may be modified concurrently.

Catalog views are atomic only where the writer can switch them, and only within one statement. Any
other reader lists files that can be replaced mid-read: it may then fail, silently miss rows, or
see one table before a change and another after it.

Files move only between a change's commit and the end of its publication, and both are detectable.
So such a reader uses optimistic concurrency: it compares commit progress before and after reading,
and retries if it differs. It takes no lock and writes nothing, so it cannot block a load.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from datetime import timedelta
from typing import TypeVar

from py4j.protocol import Py4JJavaError

from meterhouse.warehouse.store import CommitProgress, Warehouse

log = logging.getLogger(__name__)

Result = TypeVar("Result")


class KeptChanging(Exception):
    """Every read attempt overlapped with a concurrent change."""


def read_whole(
    warehouse: Warehouse,
    read: Callable[[], Result],
    attempts: int = 10,
    pause: timedelta = timedelta(seconds=5),
) -> Result:
    """Return the result of ``read``, retrying until it sees a consistent snapshot of all tables.

    A change whose writer was interrupted after committing is read as if it were published.

    Args:
        read: Opens the tables and runs any number of actions. It may be retried, and must not
            return a lazy DataFrame that has yet to read them.
        pause: The delay between attempts.

    Raises:
        KeptChanging: If every attempt overlapped with a change. An error that no
            concurrent change could have caused is re-raised immediately.
    """
    last_error = None
    for attempt in range(attempts):
        if attempt:
            log.info(
                "The tables changed while they were read; starting over in %s", pause
            )
            time.sleep(pause.total_seconds())
        before = _try_read_progress(warehouse)
        last_error = None
        try:
            result = read()
        except Exception as error:
            if before and not before.staged and before == _try_read_progress(warehouse):
                raise
            last_error = error
        else:
            if before and before == _try_read_progress(warehouse):
                return result
    raise KeptChanging(
        f"{warehouse.root} was changing in all {attempts} attempts"
    ) from last_error


def _try_read_progress(warehouse: Warehouse) -> CommitProgress | None:
    """Return the commit progress, or None if its metadata files were being moved or rewritten."""
    try:
        return warehouse.progress()
    except (Py4JJavaError, TypeError, ValueError):
        return None
