"""Retry a step after a transient failure, such as a brief storage outage.

Spark already retries failed tasks. This covers what it does not: directory listings, file
commits, and failures that persist after a task's retries are exhausted.
"""

import logging
import random
import time
from collections.abc import Callable
from dataclasses import dataclass
from typing import TypeVar

T = TypeVar("T")

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Retry up to ``retries`` times with exponential backoff and random jitter."""

    retries: int
    wait_seconds: float
    jitter_seconds: float = 0.1

    def call(self, action: Callable[[], T]) -> T:
        """Run ``action``, which must be idempotent. Return its result or raise its last error."""
        for attempt in range(self.retries):
            try:
                return action()
            except Exception as error:
                delay = self.wait_seconds * 2**attempt + random.uniform(
                    0, self.jitter_seconds
                )
                log.warning("trying again in %.2f s after: %s", delay, error)
                time.sleep(delay)
        return action()
