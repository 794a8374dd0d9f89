"""Job run logging. Attach a handler to the ``callboard`` logger to store or forward the logs."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

logger = logging.getLogger("callboard")


@contextmanager
def logged(activity: str) -> Iterator[None]:
    """Log the start, end and duration of an activity. Exceptions are logged and re-raised."""
    logger.info("%s started", activity)
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        logger.error(
            "%s failed after %.1f s: %s", activity, time.monotonic() - start_time, error
        )
        raise
    logger.info("%s finished in %.1f s", activity, time.monotonic() - start_time)
