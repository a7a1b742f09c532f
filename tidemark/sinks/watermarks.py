"""Persist a table's high watermark: the source change timestamp up to which all its targets are loaded."""

import logging
from datetime import datetime

from tidemark.functions.times import parse_time, format_timestamp
from tidemark.runtime.folders import Folder
from tidemark.sinks.journal import Journal

log = logging.getLogger(__name__)


class Watermark:
    """A watermark stored as one-line text files, each numbered by its lake version.

    The numbering resolves races: a slow run that writes last cannot override a later version's watermark.
    """

    def __init__(self, folder: Folder):
        self._path = folder.path
        self._journal = Journal(folder, "watermark.txt")

    def read(self) -> datetime | None:
        """Return the current watermark, or None if it is missing or corrupt, which triggers a full read."""
        return self._read(self._journal.last_number())

    def as_of(self, version_no: int) -> datetime | None:
        """Return the watermark that was in effect at the given lake version."""
        return self._read(
            max(
                (number for number in self._journal.numbers() if number <= version_no),
                default=None,
            )
        )

    def store(self, version_no: int, watermark: datetime | None) -> None:
        """Store the watermark for a lake version. Version 0 holds a watermark set before the initial load.

        The first watermark stored for a version is never overwritten. An existing one can only come from a restore
        that lost the race for that version, and that earlier watermark just makes the next run read more rows.
        """
        if not self._journal.claim(
            version_no, f"{format_timestamp(watermark) if watermark else ''}\n"
        ):
            log.warning(
                "%s keeps the watermark that it already has for version %d",
                self._path,
                version_no,
            )

    def _read(self, version_no: int | None) -> datetime | None:
        if version_no is None:
            return None
        text = self._journal.read(version_no).strip()
        try:
            return parse_time(text or None)
        except ValueError:
            log.warning("ignoring the damaged watermark %r in %s", text, self._path)
            return None
