"""An append-only log of small, immutable, numbered text records."""

from tidemark.runtime.folders import Folder

RECORD_GLOB = "[0-9]*"


class Journal:
    """A folder of numbered records, where the highest-numbered record is the current one.

    Writes are atomic, and only one writer can claim a given number. Like a streaming
    checkpoint, this requires a file system with atomic renames.
    """

    def __init__(self, folder: Folder, file_name: str):
        self._folder = folder
        self._file_name = file_name

    def numbers(self) -> list[int]:
        return [int(name) for name in self._folder.names(RECORD_GLOB)]

    def last_number(self) -> int | None:
        name = self._folder.last_name(RECORD_GLOB)
        return None if name is None else int(name)

    def has(self, number: int) -> bool:
        return self._slot(number).exists()

    def read(self, number: int) -> str:
        return self._slot(number).read_text(self._file_name)

    def claim(self, number: int, text: str) -> bool:
        """Atomically write ``text`` as record ``number``. Return False if another writer has already claimed it."""
        if self.has(number):
            return False
        # A file rename can overwrite its destination, but a folder rename never overwrites a non-empty folder.
        temp_folder = self._folder.unique_child("_pending")
        temp_folder.write_text(self._file_name, text)
        temp_folder.rename_to(self._slot(number))
        return self.read(number) == text

    def _slot(self, number: int) -> Folder:
        return self._folder.child(f"{number:012d}")


class GaplessJournal(Journal):
    """A journal numbered consecutively from 1, so the latest record can be found without a directory listing."""

    def __init__(self, folder: Folder, file_name: str):
        super().__init__(folder, file_name)
        self._known = 0

    def last_number(self) -> int | None:
        latest, step = self._known, 1
        while step:
            latest, step = (
                (latest + step, 2 * step)
                if self.has(latest + step)
                else (latest, step // 2)
            )
        self._known = latest
        return latest or None
