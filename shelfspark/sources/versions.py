"""Versioned storage for atomically replacing tables and models.

A *store* is a directory of numbered versions, each immutable once published. The name of the latest
empty pointer file in ``_published`` identifies the current version. File creation is atomic on
every file system and object store, so readers always see a complete version, and in-flight reads of
the previous version can finish. Versions are never deleted.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass
from posixpath import join, split

from pyspark.sql import SparkSession

from shelfspark import storage
from shelfspark.errors import InputError

_POINTER_DIR = "_published"
_POINTER_PATTERN = re.compile(r"[0-9]{9}-version-([0-9]+)")
_VERSION_PATTERN = re.compile(r"version-([0-9]+)")


@dataclass(frozen=True)
class Store:
    """A directory of immutable versions. Concurrent writers are not supported."""

    spark: SparkSession
    location: str

    def folder(self, version: int) -> str:
        """Return the directory path for a version."""
        return join(self.location, f"version-{version}")

    def history(self) -> list[int]:
        """Return the version numbers in publication order."""
        return self._numbers(join(self.location, _POINTER_DIR), _POINTER_PATTERN)

    def current(self) -> int | None:
        """Return the current version number, or None if nothing has been published."""
        return next(reversed(self.history()), None)

    def next_version(self) -> int:
        """Return the next unused version number, skipping incomplete versions from failed runs."""
        return (
            max(
                self._numbers(self.location, _VERSION_PATTERN) + self.history(),
                default=0,
            )
            + 1
        )

    def publish(self, version: int) -> None:
        """Mark a fully written version as current."""
        pointer = f"{len(self.history()) + 1:09d}-version-{version}"
        storage.write_text(self.spark, join(self.location, _POINTER_DIR, pointer), "")

    def add(self, write_fn: Callable[[str], object]) -> str:
        """Write a new version with ``write_fn``, publish it, and return its directory."""
        version = self.next_version()
        write_fn(self.folder(version))
        self.publish(version)
        return self.folder(version)

    def restore(self, version: int) -> None:
        """Roll back to a previously published version."""
        if version not in self.history():
            raise InputError(f"{self.location} has never published a version {version}")
        self.publish(version)

    def require_only_versions(self) -> None:
        """Raise InputError if the location contains unversioned data that publishing would hide."""
        for name in storage.children(self.spark, self.location):
            if not name.startswith(("_", ".")) and not _VERSION_PATTERN.fullmatch(name):
                raise InputError(
                    f"{self.location} is no store of versions: it holds {name}"
                )

    def _numbers(self, directory: str, pattern: re.Pattern) -> list[int]:
        matches = map(pattern.fullmatch, storage.children(self.spark, directory))
        return [int(match[1]) for match in matches if match]


def get_sidecar_store(spark: SparkSession, table_path: str) -> Store:
    """Return the hidden store that stages a plain table's replacements and retains its history."""
    parent, name = split(storage.qualify_path(spark, table_path))
    return Store(spark, join(parent, f".{name}.versions"))


def resolve_current_location(spark: SparkSession, location: str) -> str:
    """Return the path to the current data of a version store or plain table."""
    path_exists = storage.exists(spark, location)
    store = (
        Store(spark, location) if path_exists else get_sidecar_store(spark, location)
    )
    if (version := store.current()) and storage.exists(spark, store.folder(version)):
        return store.folder(version)
    return location
