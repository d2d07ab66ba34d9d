"""Atomic replacement of a folder's contents using versioned subfolders.

Each version is written to its own subfolder (``v00000001``, ``v00000002``, ...) and committed with
a marker file. Readers use the latest committed version, so partial writes are never visible and a
job can read the version it is replacing. This module deletes nothing; ``find_unused_folders``
lists the folders that can be removed.
"""

import re
from collections.abc import Callable, Iterator

from reachmark.sources.folders import Folder
from reachmark.sources.publishing import REPLACED

_COMPLETE = "_COMPLETE"
_DATA_FOLDER_PATTERN = re.compile(r"v\d{8}|.*=.*|_.*|checkpoint")


def _version_name(number: int) -> str:
    return f"v{number:08d}"


def _list_version_numbers(folder: Folder) -> list[int]:
    return [int(name[1:]) for name in folder.names("v" + "[0-9]" * 8)]


def get_current_version(folder: Folder) -> Folder:
    """Return the latest committed version, or version 0 if none has been committed."""
    for number in reversed(_list_version_numbers(folder)):
        if (folder / _version_name(number) / _COMPLETE).exists():
            return folder / _version_name(number)
    return folder / _version_name(0)


def list_superseded_versions(folder: Folder) -> list[Folder]:
    """List versions older than the current one. Newly started jobs will not read them."""
    versions = [
        folder / _version_name(number) for number in _list_version_numbers(folder)
    ]
    current = get_current_version(folder)
    return [version for version in versions if version.path < current.path]


def find_unused_folders(folder: Folder) -> Iterator[Folder]:
    """Recursively yield subfolders that hold superseded versions or replaced contents."""
    yield from list_superseded_versions(folder)
    for name in folder.names(folders_only=True):
        if name == REPLACED:
            yield folder / name
        elif not _DATA_FOLDER_PATTERN.fullmatch(name):
            yield from find_unused_folders(folder / name)


def publish_version(folder: Folder, write: Callable[[str], None]) -> Folder:
    """Call ``write`` with the path of a new version, then commit it as the current version."""
    version = folder / _version_name(max(_list_version_numbers(folder), default=0) + 1)
    write(version.path)
    version.touch(_COMPLETE)
    return version
