"""A write-then-commit protocol for updating a folder's contents atomically.

Spark's overwrite mode deletes existing data before the write finishes, so a failed job can lose
data. Here, each write goes to a new folder under ``_data``, and a numbered commit file under
``_published`` then lists the active folders. Readers use the latest commit; reading the root
folder directly finds no data rather than stale rows. Writes never delete files, so running
readers are unaffected and earlier versions can be recovered.
"""

from collections.abc import Collection
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import SparkSession

from slotbook.folders import Folder

_DATA = "_data"
_RECORDS = "_published"


class ConcurrentWriteError(RuntimeError):
    """Raised when another job commits to the same dataset during a write."""


@dataclass(frozen=True)
class Commit:
    """A commit log entry. Version 0, with empty content, means nothing has been committed."""

    number: int
    content: dict


class CommitLog:
    """The versioned commit log of a dataset. Assumes one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)
        self._seen = Commit(0, {})
        self._made: set[str] = set()

    def latest(self) -> Commit:
        """Return the latest commit.

        Versions are contiguous, so an exponential search finds it without a directory listing.
        """
        version, stride = self._seen.number, 1
        while stride:
            if self.folder.has(self._record(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._seen.number:
            self._seen = Commit(version, self.folder.read_json(self._record(version)))
        return self._seen

    def begin(self) -> Commit:
        """Return the base commit for a write. Fails if a new dataset's folder has other files."""
        commit = self.latest()
        if commit.number == 0 and set(self.folder.entries()) - {_DATA, _RECORDS}:
            raise FileExistsError(f"{self.folder.path} already holds other files")
        return commit

    def fresh_folder(self) -> str:
        """Allocate a unique name for a new data folder."""
        name = f"{_DATA}/{uuid4().hex}"
        self._made.add(name)
        return name

    def erase_own_folders(self, keep: Collection[str]) -> None:
        """Delete the data folders allocated by this instance, except those in ``keep``."""
        for name in self._made - set(keep):
            self.folder.erase(name)

    def data_folders(self) -> list[str]:
        """List all data folders, including uncommitted ones."""
        return [f"{_DATA}/{name}" for name in self.folder.entries(_DATA)]

    def publish(self, base_commit: Commit, content: dict) -> None:
        """Commit ``content`` as the next version after ``base_commit``."""
        if not self.folder.add_json(self._record(base_commit.number + 1), content):
            raise ConcurrentWriteError(
                f"{self.folder.path} changed during the write; run again"
            )
        self._seen = Commit(base_commit.number + 1, content)

    @staticmethod
    def _record(version: int) -> str:
        return f"{_RECORDS}/{version:08d}.json"
