"""Atomic commit protocol for Parquet tables, so an interrupted write never leaves a partial table.

Spark stages files under ``_incoming``, next to the table. A single rename to ``_committed`` is the commit point:
before it the table is unchanged, and after it the whole write is visible. The new files then replace the old ones. If
the writer is interrupted, readers get the pending files from ``_committed`` and the next writer completes the renames.

Replaced folders are deleted if this process wrote them. Others remain under ``_replaced`` for a retention policy to
expire. The file system must support atomic renames. Concurrency control is optimistic: a writer retries on conflict,
but there is no table lock, so two processes must not commit to the same table simultaneously.
"""

import threading
import time
import uuid
from collections.abc import Callable, Sequence
from enum import StrEnum
from typing import TypeVar

from pyspark.sql import SparkSession

from airskill.sources import files

INCOMING = "_incoming"
COMMITTED = "_committed"
REPLACED = "_replaced"
SUCCESS_MARK = "_SUCCESS"
ATTEMPTS = 3

Result = TypeVar("Result")

# A job's threads write different tables, but share one lock because any of them may trigger recovery of all tables.
_turn = threading.RLock()
# Maps each folder written by this process to the Spark job ID in its file names.
_own_folders: dict[str, str] = {}


class TableUnavailableError(Exception):
    """Raised when a required table was never written, is missing its folder, or keeps being modified concurrently."""


class _ConcurrentWriteError(Exception):
    """Raised when another writer has committed since this write's input was read."""


class WriteScope(StrEnum):
    """The scope of existing data that a write overwrites."""

    TABLE = "table"
    PARTITIONS = "partitions"
    NOTHING = "append"


def _parse_write_id(file_name: str) -> str | None:
    """Extract the Spark job ID from a file name such as ``part-00000-<id>.c000.snappy.parquet``."""
    prefix, _, remainder = file_name.partition("-")
    return remainder.partition("-")[2][:36] if prefix == "part" else None


class TableFolder:
    """Manage commits to a table's folder. A *part* is a path suffix: a partition, a file, or "" for the whole table.

    The ``after_rename`` hook runs after every rename. Fault-injection drills raise from it to simulate a writer crash.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.after_rename: Callable[[], None] = lambda: None
        self._read_by_thread: dict[int, tuple] = {}

    def side(self, stage: str, write_name: str = "") -> str:
        """Return the table's incoming, committed or replaced folder, or the subfolder for one write."""
        layer_dir, _, table_name = self.path.rpartition("/")
        return f"{layer_dir}/{stage}/{table_name}/{write_name}".rstrip("/")

    def exists(self) -> bool:
        return files.exists(self.spark, self.path)

    def is_written(self) -> bool:
        """Return whether the table has been written, even with no rows."""
        return (
            files.has_content(self.spark, self.path)
            or self.unfinished_write() is not None
        )

    def unfinished_write(self) -> str | None:
        """Return the name of the committed write whose files have not all been moved into place, if any."""
        return min(
            files.list_entry_names(self.spark, self.side(COMMITTED)), default=None
        )

    def recover(self) -> bool:
        """Roll forward an interrupted commit and return whether there was one. Readers see no change."""
        with _turn:
            if write_name := self.unfinished_write():
                self._put_in_place(write_name)
                if files.exists(
                    self.spark, committed_dir := self.side(COMMITTED, write_name)
                ):
                    # The first write may have had no rows. Create the folder so the table is not reported missing.
                    files.make_folder(self.spark, self.path)
                    self._rename(
                        committed_dir, f"{self.side(REPLACED, write_name)}/{COMMITTED}"
                    )
        return write_name is not None

    def revise(self, transaction: Callable[[], Result]) -> Result:
        """Run a transaction that reads this table and then writes it once, retrying on a write conflict.

        Committing rows derived from a stale read would silently overwrite the other writer's changes.
        """
        for _ in range(ATTEMPTS):
            with _turn:
                self.recover()
                self._read_by_thread[threading.get_ident()] = self._state()
            try:
                return transaction()
            except _ConcurrentWriteError:
                continue
            finally:
                self._read_by_thread.pop(threading.get_ident(), None)
        raise TableUnavailableError(
            f"{self.path} was changed by other writers during {ATTEMPTS} attempts"
        )

    def _state(self) -> tuple:
        """Return a version token that changes on every commit."""
        return files.get_modification_time(self.spark, self.path), self._progress()

    def _new_write(self, scope: WriteScope) -> str:
        return f"{time.time_ns()}-{uuid.uuid4().hex[:8]}.{scope}"

    def _commit(self, write_name: str) -> None:
        """Commit the files staged under ``_incoming`` for ``write_name``."""
        staging_dir, committed_dir, replaced_dir = (
            self.side(stage, write_name) for stage in (INCOMING, COMMITTED, REPLACED)
        )
        parts = self._parts_in(staging_dir)
        names = (
            name
            for entry in self._entries(staging_dir)
            for name in files.iter_file_names(self.spark, staging_dir + entry)
        )
        write_id = next(map(_parse_write_id, names), None)
        with _turn:
            self.recover()
            if (
                read_version := self._read_by_thread.pop(threading.get_ident(), None)
            ) and read_version != self._state():
                files.remove_folder(self.spark, staging_dir)
                raise _ConcurrentWriteError
            owned_parts = [part for part in parts if self._is_own(part)]
            if self._is_one_rename(staging_dir, parts):
                self._rename(staging_dir + parts[0], self.path + parts[0])
                files.remove_folder(self.spark, staging_dir)
            else:
                self._rename(staging_dir, committed_dir)
                self._put_in_place(write_name)
                files.remove_folder(self.spark, committed_dir)
            for part in owned_parts:
                files.remove_folder(self.spark, replaced_dir + part)
                _own_folders.pop(self.path + part, None)
            if owned_parts and not files.has_content(self.spark, replaced_dir):
                files.remove_folder(self.spark, replaced_dir)
            if write_id and not write_name.endswith(WriteScope.NOTHING):
                _own_folders.update((self.path + part, write_id) for part in parts)

    def _is_one_rename(self, staging_dir: str, parts: Sequence[str]) -> bool:
        """Return whether the write only adds one file or folder, so a single atomic rename can commit it."""
        if len(parts) != 1 or files.exists(self.spark, self.path + parts[0]):
            return False
        return files.has_content(self.spark, staging_dir + parts[0])

    def _is_own(self, part: str) -> bool:
        """Return whether this process wrote the part's folder and every file currently in it."""
        write_id = _own_folders.get(self.path + part) or _own_folders.get(self.path)
        names = files.iter_file_names(self.spark, self.path + part) if write_id else ()
        return {_parse_write_id(name) for name in names if name != SUCCESS_MARK} == {
            write_id
        }

    def _put_in_place(self, write_name: str) -> None:
        """Move a committed write's files into the table. Every step is idempotent.

        An empty folder is a tombstone for a deleted partition and is not moved.
        """
        committed_dir = self.side(COMMITTED, write_name)
        replaced_dir = self.side(REPLACED, write_name)
        for part in self._parts_in(committed_dir):
            if files.exists(self.spark, self.path + part) and files.exists(
                self.spark, committed_dir + part
            ):
                self._rename(self.path + part, replaced_dir + part)
            if not part or files.has_content(self.spark, committed_dir + part):
                self._rename(committed_dir + part, self.path + part)

    def _rename(self, source: str, target: str) -> None:
        files.move(self.spark, source, target)
        self.after_rename()

    def _parts_in(self, folder: str) -> list[str]:
        """List the parts remaining in a write's folder."""
        if folder.endswith(WriteScope.TABLE):
            return [""] if files.exists(self.spark, folder) else []
        parts = self._entries(folder)
        if folder.endswith(WriteScope.PARTITIONS):
            return parts
        return [
            part + file
            for part in parts
            for file in (self._entries(folder + part) if "=" in part else [""])
        ]

    def _entries(self, folder: str) -> list[str]:
        return [
            f"/{name}"
            for name in files.list_entry_names(self.spark, folder)
            if not name.startswith(("_", "."))
        ]

    def _look(
        self,
        requested_parts: Sequence[str],
        callback: Callable[[dict[str, list[str]]], object],
    ):
        """Call ``callback`` with the latest committed paths of ``requested_parts``, grouped by base path.

        Retry if another process renames files during the call, since the listing could be incomplete.
        """
        for _ in range(ATTEMPTS):
            initial_progress = self._progress()
            result = callback(self._paths(requested_parts, *initial_progress[1:]))
            if self._progress() == initial_progress:
                return result
        raise TableUnavailableError(f"{self.path} is being rewritten")

    def _progress(self) -> tuple[int | None, str | None, list[str]]:
        """Return when a write was last committed or completed, the unfinished write (if any) and its pending parts."""
        modified_at = files.get_modification_time(self.spark, self.side(COMMITTED))
        write_name = None if modified_at is None else self.unfinished_write()
        return (
            modified_at,
            write_name,
            self._parts_in(self.side(COMMITTED, write_name)) if write_name else [],
        )

    def _paths(
        self,
        requested_parts: Sequence[str],
        write_name: str | None,
        pending_parts: list[str],
    ) -> dict[str, list[str]]:
        def list_nonempty(root: str, superseded_parts: Sequence[str] = ()) -> list[str]:
            parts = set(
                self._entries(root) if "" in requested_parts else requested_parts
            ) - set(superseded_parts)
            return [
                root + part
                for part in sorted(parts)
                if files.has_content(self.spark, root + part)
            ]

        if write_name:
            committed_dir = self.side(COMMITTED, write_name)
            return {
                committed_dir: list_nonempty(committed_dir),
                self.path: (
                    []
                    if "" in pending_parts
                    else list_nonempty(self.path, pending_parts)
                ),
            }
        self._refuse_if_lost()
        return {
            self.path: [
                self.path + part
                for part in requested_parts
                if files.exists(self.spark, self.path + part)
            ]
        }

    def _refuse_if_lost(self) -> None:
        if not self.exists() and files.has_content(self.spark, self.side(REPLACED)):
            raise TableUnavailableError(
                f"{self.path} was written before, but its folder is gone"
            )
