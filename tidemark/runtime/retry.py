"""Retry operations after transient failures, such as a dropped connection."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from time import sleep
from typing import TypeVar

from tidemark.errors import ConcurrentUpdate, SyncError

log = logging.getLogger(__name__)

T = TypeVar("T")

MAX_CONFLICT_ATTEMPTS = 5


@dataclass(frozen=True)
class RetryPolicy:
    """A retry policy with a maximum number of attempts and capped exponential backoff."""

    attempts: int = 3
    first_wait_seconds: float = 1.0
    longest_wait_seconds: float = 8.0

    def call(self, description: str, func: Callable[[], T]) -> T:
        """Call ``func`` with retries and return its result. The final failure and any ``SyncError`` propagate."""
        for attempt in range(1, self.attempts):
            try:
                return func()
            except SyncError:
                raise
            except Exception as error:
                delay = min(
                    self.first_wait_seconds * 2 ** (attempt - 1),
                    self.longest_wait_seconds,
                )
                log.warning(
                    "%s: attempt %d failed with %s, retrying in %g s",
                    description,
                    attempt,
                    summarize_error(error),
                    delay,
                )
                sleep(delay)
        return func()


def retry_on_conflict(func: Callable[[], T]) -> T:
    """Call ``func``, retrying on write conflicts. It must reload the stored state on each attempt."""
    for _ in range(MAX_CONFLICT_ATTEMPTS - 1):
        try:
            return func()
        except ConcurrentUpdate as conflict:
            log.warning("%s; starting over", conflict)
    return func()


def summarize_error(error: BaseException) -> str:
    """Return the error's type and message without the JVM stack trace that Spark appends."""
    message = str(error).split("\n\tat ")[0]
    return f"{type(error).__name__}: {' '.join(message.split())}"
