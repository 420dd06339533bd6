"""Versioned outputs with atomic commits.

Each run writes to a new subfolder of the output folder. The ``_CURRENT`` pointer file is updated only after
the write completes. Readers that follow ``_CURRENT`` never see partial, duplicate or stale output, no matter
when a run fails. Older versions remain available until the storage lifecycle policy expires them.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from typing import Any

from arborline.storage import AtomicFileWriter, Location, PathLike

POINTER_FILENAME = "_CURRENT"
STAGING_DIR = "_staging"


def read_pointer(folder: PathLike) -> dict[str, Any]:
    """Return the state committed by the last successful run, or an empty dict if there is none."""
    pointer = Location.of(folder) / POINTER_FILENAME
    return json.loads(b"".join(pointer.blocks())) if pointer.is_file() else {}


def write_pointer(folder: Location, state: dict[str, Any]) -> None:
    AtomicFileWriter(folder, folder / STAGING_DIR).put(
        POINTER_FILENAME, json.dumps(state, indent=2).encode()
    )


def new_version_name() -> str:
    """Generate a unique folder name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"


@contextmanager
def new_version(folder: PathLike) -> Iterator[Location]:
    """Yield a new version folder, and commit it as the current version if the block exits without an error."""
    folder = Location.of(folder)
    name = new_version_name()
    yield folder / name
    write_pointer(folder, {"version": name})


def get_current_version(folder: PathLike) -> Location:
    """Return the folder of the latest committed version."""
    state = read_pointer(folder)
    if "version" not in state:
        raise FileNotFoundError(f"no run has finished writing {folder}")
    return Location.of(folder) / state["version"]
