"""Lease-based distributed locking across processes and machines."""

import logging
import threading
import time
import uuid

from tidemark.runtime.folders import Folder
from tidemark.runtime.retry import summarize_error
from tidemark.sinks.journal import GaplessJournal

log = logging.getLogger(__name__)


class Lease:
    """A distributed lock held for the duration of a ``with`` block. Entering blocks until it is acquired.

    The holder renews the lease in the background, so a killed job blocks others for at most ``seconds``. Clock skew
    between machines must be well below that duration.
    """

    def __init__(
        self, folder: Folder, seconds: float = 300.0, poll_seconds: float = 0.25
    ):
        self._path = folder.path
        self._journal = GaplessJournal(folder, "lease.txt")
        self._seconds = seconds
        self._poll_seconds = poll_seconds
        self._holder = uuid.uuid4().hex
        self._record_no = 0
        self._done = threading.Event()
        self._renewer = threading.Thread(target=self._renew, daemon=True)

    def __enter__(self) -> None:
        if not self._take():
            log.info("waiting for the job that holds %s", self._path)
            while not self._take():
                time.sleep(self._poll_seconds)
        self._renewer.start()

    def __exit__(self, *exc_info: object) -> None:
        self._done.set()
        self._renewer.join()
        self._record(until=0)

    def _take(self) -> bool:
        self._record_no = self._journal.last_number() or 0
        expires_at = (
            float(self._journal.read(self._record_no).split()[0])
            if self._record_no
            else 0
        )
        return expires_at <= time.time() and self._record(
            until=time.time() + self._seconds
        )

    def _renew(self) -> None:
        while not self._done.wait(self._seconds / 3):
            try:
                if not self._record(until=time.time() + self._seconds):
                    log.warning("%s ran out and was taken by another job", self._path)
                    return
            except Exception as error:
                log.warning(
                    "renewing %s failed with %s, and will be tried again",
                    self._path,
                    summarize_error(error),
                )

    def _record(self, until: float) -> bool:
        """Write this holder's next journal record. Return False if another job wrote that record first."""
        # An earlier write may have succeeded even though it raised.
        while self._journal.has(
            self._record_no + 1
        ) and self._holder in self._journal.read(self._record_no + 1):
            self._record_no += 1
        claimed = self._journal.claim(self._record_no + 1, f"{until} {self._holder}\n")
        self._record_no += claimed
        return claimed
