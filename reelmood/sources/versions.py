"""Numbered, write-once versions of a table or an export."""

import posixpath
import re
import uuid
from dataclasses import dataclass

from reelmood.runtime.folders import Folder

FULL = "full"
CHANGES = "changes"

# Writer options that make Spark write the _SUCCESS marker, which identifies a committed version.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_VERSION_NAME_PATTERN = re.compile(rf"(\d{{10}})-({FULL}|{CHANGES})-[0-9a-f]{{8}}")


@dataclass(frozen=True)
class Version:
    """A single write: either all rows (``FULL``) or a delta on earlier versions (``CHANGES``)."""

    number: int
    kind: str
    path: str


class VersionLog:
    """A log of numbered subdirectories, each written once by one Spark job.

    A version is committed only once Spark has written its ``_SUCCESS`` marker, so partial writes
    are invisible and readers of an older version are unaffected. Concurrent writers are not
    supported.
    """

    def __init__(self, folder: Folder) -> None:
        self._folder = folder

    def current(self, before: int | None = None) -> list[Version]:
        """Return the latest full version and its deltas, oldest first, optionally below ``before``."""
        versions = []
        for version in reversed(self._attempts()):
            if (before is None or version.number < before) and self._is_finished(
                version
            ):
                versions.append(version)
                if version.kind == FULL:
                    break
        return versions[::-1]

    def last_number(self) -> int:
        """Return the latest committed version number, or 0 if there is none."""
        committed = filter(self._is_finished, reversed(self._attempts()))
        return next((version.number for version in committed), 0)

    def new_path(self, version_number: int, kind: str) -> str:
        """Return a unique path for a write attempt, to avoid colliding with failed attempts."""
        return (
            f"{self._folder.path}/{version_number:010d}-{kind}-{uuid.uuid4().hex[:8]}"
        )

    def superseded(self) -> list[str]:
        """Return the paths no longer needed to read the latest version or the previous one."""
        retained = self.current(before=self.last_number())
        oldest_retained = retained[0].number if retained else 0
        return [
            version.path
            for version in self._attempts()
            if version.number < oldest_retained
        ]

    def _attempts(self) -> list[Version]:
        matches = filter(
            None, map(_VERSION_NAME_PATTERN.fullmatch, sorted(self._folder.names()))
        )
        return [
            Version(int(match[1]), match[2], f"{self._folder.path}/{match[0]}")
            for match in matches
        ]

    def _is_finished(self, version: Version) -> bool:
        return self._folder.holds(f"{posixpath.basename(version.path)}/_SUCCESS")
