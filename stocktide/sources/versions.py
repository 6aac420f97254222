"""Versioned Parquet output for atomic, idempotent writes.

Data is written to a new folder, then published by creating an empty commit marker. The marker's name
includes the input label (a run, delivery or micro-batch), so one step both publishes the data and
records the input as applied. Concurrent writers are not supported.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from urllib.parse import unquote

from stocktide.sources.location import Location, as_file_name


@dataclass(frozen=True)
class Version:
    number: int
    label: str
    folder: Location


class VersionedFolder:
    """A sequence of versions, each stored as a folder containing one or more tables."""

    def __init__(self, location: Location):
        self.location = location
        self._markers = location / "_committed"
        self._known: list[Version] = []

    def versions(self) -> list[Version]:
        """Return the committed versions, oldest first."""
        if not self._still_current():
            self._known = [
                self._version(marker_name) for marker_name in self._markers.names()
            ]
        return list(self._known)

    def labels(self) -> list[str]:
        return [version.label for version in self.versions()]

    def latest(self) -> Version:
        versions = self.versions()
        if not versions:
            raise FileNotFoundError(
                f"nothing has been committed to {self.location.uri}"
            )
        return versions[-1]

    def superseded(self) -> list[Location]:
        """Return all version folders except the latest, for storage retention policies to expire."""
        return [version.folder for version in self.versions()[:-1]]

    @contextmanager
    def commit(self, label: str = "") -> Iterator[Version]:
        """Yield a new version to write to, and commit it only if the block succeeds."""
        version_number = (
            max((version.number for version in self.versions()), default=0) + 1
        )
        marker_name = (
            f"{version_number:010d}-{uuid.uuid4().hex[:8]}-{as_file_name(label)}"
        )
        yield self._version(marker_name)
        (self._markers / marker_name).write_text("")
        self._known.append(self._version(marker_name))

    def _still_current(self) -> bool:
        """Check whether the cached versions are current, so long-running streams don't list all markers per batch.

        Data is written before its marker, so there is no new commit unless the next version's folder exists.
        """
        if not self._known:
            return False
        last_version = self._known[-1]
        return (
            last_version.folder.exists()
            and not (self.location / f"{last_version.number + 1:010d}").exists()
        )

    def _version(self, marker_name: str) -> Version:
        version_number, attempt_id, label = marker_name.split("-", 2)
        return Version(
            int(version_number),
            unquote(label),
            self.location / version_number / attempt_id,
        )
