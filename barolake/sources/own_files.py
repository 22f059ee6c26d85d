"""Clean up replaced data files that were written by the current process.

A stream replaces its own output in every batch, and would otherwise leave thousands of stale files
a day. Files written by other runs are never deleted; their retention is up to the table's owner.
"""

from collections import deque
from functools import cache

from barolake.sources.files import StoragePath


class CreatedFileTracker:
    """Tracks the files and folders this process created in one table, by relative path."""

    def __init__(self) -> None:
        self._made: set[str] = set()
        self._replaced: deque[tuple[StoragePath, set[str], set[str]]] = deque()

    def note_write(self, files: set[str], stored_folders: set[str]) -> None:
        """Record newly committed files and any of their folders that did not already exist."""
        self._made |= files | (_top_level_folders(files) - stored_folders)

    def note_replaced(
        self, backup_path: StoragePath, files: set[str], versions_kept: int
    ) -> None:
        """Record replaced files and delete tracked ones older than the last ``versions_kept``."""
        tracked_files = files & self._made
        tracked_folders = _top_level_folders(files) & self._made
        self._made -= tracked_files | tracked_folders
        if tracked_files:
            self._replaced.append((backup_path, tracked_files, tracked_folders))
        while len(self._replaced) > versions_kept:
            _delete_paths(*self._replaced.popleft())


@cache
def own_files(table_path: str) -> CreatedFileTracker:
    """Return the process-wide file tracker for a table."""
    return CreatedFileTracker()


def _top_level_folders(files: set[str]) -> set[str]:
    return {name.partition("/")[0] for name in files if "/" in name}


def _delete_paths(base_path: StoragePath, files: set[str], folders: set[str]) -> None:
    for name in files:
        (base_path / name).remove_file()
    for name in folders:
        (base_path / name).remove_if_empty()
    base_path.remove_if_empty()
