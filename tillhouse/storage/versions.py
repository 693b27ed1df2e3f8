"""Versioned storage for atomically replacing a folder's contents."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property

from tillhouse.storage.files import Location

_COMMIT_MARKER = ".complete"


class VersionStore:
    """Numbered version subfolders, each visible only once a commit marker exists alongside it.

    Creating the marker commits the version atomically, so readers never see a partial write, even on object
    stores. Uncommitted output from a failed writer is ignored and does not block later writes.

    Each instance caches its folder listing, so the only newer versions it sees are those it publishes itself.
    """

    def __init__(self, folder: Location):
        self.folder = folder

    @cached_property
    def complete(self) -> dict[int, Location]:
        """The committed versions, keyed by version number in ascending order."""
        names = [
            name.removesuffix(_COMMIT_MARKER)
            for name in self.folder.names()
            if name.endswith(_COMMIT_MARKER)
        ]
        return {int(name.partition("-")[0]): self.folder / name for name in names}

    def latest(self) -> Location | None:
        return next(reversed(self.complete.values()), None)

    @contextmanager
    def publishing(self, version_number: int | None = None) -> Iterator[Location]:
        """Yield the location for a new version and commit it if the block exits without an exception."""
        if version_number is None:
            version_number = max(self.complete, default=0) + 1
        name = f"{version_number:010d}-{uuid.uuid4().hex[:8]}"
        yield self.folder / name
        (self.folder / f"{name}{_COMMIT_MARKER}").create_file()
        self.complete[version_number] = self.folder / name


def read_metadata(folder: Location) -> dict:
    """Return the latest metadata written to ``folder``, or an empty dict if there is none."""
    latest = VersionStore(folder).latest()
    return json.loads(latest.read_text()) if latest else {}


def write_metadata(folder: Location, metadata: dict) -> None:
    """Atomically replace the small JSON metadata document in ``folder``."""
    with VersionStore(folder).publishing() as file:
        file.create_file(json.dumps(metadata))
