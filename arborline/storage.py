"""Shared storage paths that resolve identically in Spark and in Python code running inside tasks."""

from __future__ import annotations

import os
import posixpath
import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import SparkSession

# On these stores, object writes are atomic and a rename is an expensive copy.
OBJECT_STORES = ("s3", "gcs", "abfs")
READ_BLOCK_BYTES = 8 << 20
MAX_NAME_BYTES = 255
MAX_PATH_BYTES = 1024


@dataclass(frozen=True)
class Location:
    """A file or directory identified by a fully qualified URI."""

    uri: str

    @classmethod
    def of(cls, path: PathLike) -> Location:
        """Resolve a path as Spark does, using the cluster's default file system if it has no scheme."""
        uri = str(path)
        if not re.match(r"[A-Za-z][\w+.-]*:/", uri):
            default_fs = SparkSession.active().sql("SET fs.defaultFS").first().value
            if default_fs.startswith("file:"):
                uri = f"file://{os.path.abspath(uri)}"
            elif uri.startswith("/"):
                uri = default_fs.rstrip("/") + uri
            else:
                raise ValueError(f"on {default_fs} a path must be absolute: {uri}")
        return cls(re.sub(r"^file:/+", "file:///", uri).rstrip("/"))

    def __str__(self) -> str:
        return self.uri

    def __truediv__(self, name: str) -> Location:
        return Location(f"{self.uri}/{name}")

    @property
    def path(self) -> str:
        """The URI without its scheme and host."""
        return re.sub(r"^[^:]+:(//[^/]*)?", "", self.uri)

    @staticmethod
    def is_impossible(path: str) -> bool:
        """Return whether a path contains a NUL or exceeds common file system and object store length limits."""
        longest_name_bytes = max(map(len, path.encode().split(b"/")))
        return (
            "\0" in path
            or longest_name_bytes > MAX_NAME_BYTES
            or len(path.encode()) > MAX_PATH_BYTES
        )

    def resolve(self) -> tuple[fs.FileSystem, str]:
        """Return the Arrow file system for this location and the path within it."""
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), self.path
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", self.uri))

    def is_file(self) -> bool:
        filesystem, path = self.resolve()
        return filesystem.get_file_info(path).is_file

    def make_folder(self) -> None:
        filesystem, path = self.resolve()
        filesystem.create_dir(path)

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subdirectories."""
        filesystem, path = self.resolve()
        entries = filesystem.get_file_info(fs.FileSelector(path))
        return sorted(
            entry.base_name for entry in entries if entry.type == fs.FileType.Directory
        )

    def blocks(self) -> Iterator[bytes]:
        """Yield the file's content in blocks of up to ``READ_BLOCK_BYTES``."""
        filesystem, path = self.resolve()
        with filesystem.open_input_stream(path, compression=None) as stream:
            while block := stream.read(READ_BLOCK_BYTES):
                yield block


PathLike = str | os.PathLike | Location


class AtomicFileWriter:
    """Writes files atomically under ``output_dir`` by writing to ``staging_dir`` and then renaming.

    A failed task therefore leaves no partial or temporary files in ``output_dir``, and a retry or
    speculative attempt simply rewrites the same file.
    """

    def __init__(self, output_dir: Location, staging_dir: Location) -> None:
        self._filesystem, self._root = output_dir.resolve()
        # Use one staging directory per writer, since file systems serialize changes to a directory.
        self._draft = f"{staging_dir.resolve()[1]}/{uuid.uuid4().hex}/draft"
        self._known_folders: set[str] = set()

    def has(self, name: str) -> bool:
        return self._filesystem.get_file_info(self._inside(name)).is_file

    def holds(self, name: str, content: bytes) -> bool:
        """Return whether the file exists with exactly this content."""
        info = self._filesystem.get_file_info(self._inside(name))
        if not info.is_file or info.size != len(content):
            return False
        with self._filesystem.open_input_stream(info.path, compression=None) as stream:
            return stream.readall() == content

    def refusal(self, name: str) -> str | None:
        """Diagnose a failed write: return why the name is invalid, or None if the failure had another cause."""
        target_path = self._inside(name)
        if Location.is_impossible(target_path):
            return "the name is too long or holds a NUL"
        parent_paths = [
            f"{self._root}/{name[:slash.start()]}" for slash in re.finditer("/", name)
        ]
        target_info, *parent_infos = self._filesystem.get_file_info(
            [target_path, *parent_paths]
        )
        if target_info.type == fs.FileType.Directory or any(
            parent.is_file for parent in parent_infos
        ):
            return "a file and a folder would share a name"
        return None

    def put(
        self,
        name: str,
        content: bytes | Iterable[bytes],
        headers: dict[str, str] | None = None,
    ) -> None:
        """Write one file. Object stores save and serve ``headers`` as metadata; other file systems ignore them."""
        target_path = self._inside(name)
        in_memory = isinstance(content, bytes)
        write_path = (
            target_path
            if in_memory and self._filesystem.type_name in OBJECT_STORES
            else self._draft
        )
        self._make_parent(target_path)
        self._make_parent(write_path)
        with self._filesystem.open_output_stream(
            write_path, compression=None, metadata=headers
        ) as stream:
            for block in [content] if in_memory else content:
                stream.write(block)
        if write_path != target_path:
            self._filesystem.move(write_path, target_path)

    def _inside(self, name: str) -> str:
        if not {"", ".", ".."}.isdisjoint(name.split("/")):
            raise ValueError(f"file name leaves its folder: {name!r}")
        return f"{self._root}/{name}"

    def _make_parent(self, path: str) -> None:
        parent = posixpath.dirname(path)
        if (
            parent not in self._known_folders
            and self._filesystem.type_name not in OBJECT_STORES
        ):
            self._filesystem.create_dir(parent)
            self._known_folders.add(parent)
