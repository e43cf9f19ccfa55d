"""File operations on any file system that Spark can access.

This is the only module that deletes files, and it deletes only paths owned by this process: those
reserved by ``claim``, found under them by ``claim_children``, or created by ``write_new``.
"""

import contextlib
import os
import shutil
import uuid
from abc import ABC, abstractmethod
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

_made: set[str] = set()


class Folder(ABC):
    """A folder on a file system. Its methods take paths relative to it."""

    write_options: Mapping[str, str] = {}

    def __init__(self, uri: str):
        self.uri = uri

    def uri_of(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def claim(self, prefix: str) -> str:
        """Reserve and return a unique name that this process may write to and later delete."""
        name = prefix + uuid.uuid4().hex
        _made.add(self.uri_of(name))
        return name

    def claim_children(self, parent: str, prefix: str) -> list[str]:
        """Return the entries of ``parent`` that start with ``prefix``, claiming them if this process owns ``parent``."""
        children = [
            f"{parent}/{name}" for name in self.names(parent) if name.startswith(prefix)
        ]
        if self.is_own(parent):
            _made.update(map(self.uri_of, children))
        return children

    def is_own(self, name: str) -> bool:
        return self.uri_of(name) in _made

    def discard(self, name: str) -> None:
        """Delete ``name`` if this process owns it; otherwise do nothing."""
        if self.is_own(name):
            self._delete(name)
            _made.discard(self.uri_of(name))

    def publish(self, temp_name: str, name: str) -> None:
        """Atomically rename ``temp_name`` to ``name``. Raises FileExistsError if ``name`` already exists."""
        if not self.is_own(temp_name):
            raise PermissionError(
                f"{self.uri_of(temp_name)} was not written by this run"
            )
        self._rename(temp_name, name)
        _made.discard(self.uri_of(temp_name))

    def write_new(self, name: str, content: bytes) -> None:
        """Atomically create a small file. Raises FileExistsError if it already exists."""
        temp_name = self.claim(".draft-")
        try:
            self._write(temp_name, content)
            self.publish(temp_name, name)
            _made.add(self.uri_of(name))
        finally:
            self.discard(temp_name)

    def write_rows(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str],
        codec: str | None = None,
    ) -> None:
        """Write ``df`` as Parquet to a new folder, partitioned by the ``partition_by`` columns."""
        df.write.options(**self.write_options).parquet(
            self.uri_of(name), partitionBy=partition_by, compression=codec
        )

    @abstractmethod
    def names(self, child: str = ".") -> list[str]:
        """Return the sorted entry names of this folder or of ``child``, or an empty list if it does not exist."""

    @abstractmethod
    def exists(self, name: str) -> bool: ...

    @abstractmethod
    def read(self, name: str) -> bytes: ...

    @abstractmethod
    def _write(self, name: str, content: bytes) -> None: ...

    @abstractmethod
    def _rename(self, source: str, target: str) -> None: ...

    @abstractmethod
    def _delete(self, name: str) -> None: ...


class MountedFolder(Folder):
    """A folder on a local or mounted disk, where Hadoop's rename would silently overwrite its target."""

    # Parquet pages have their own checksums, so Hadoop's .crc sidecar files are not needed.
    write_options = {
        "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "fs.file.impl.disable.cache": "true",
    }

    def __init__(self, uri: str, path: str):
        super().__init__(uri)
        self._path = Path(path)

    def names(self, child: str = ".") -> list[str]:
        return sorted(os.listdir(self._path / child)) if self.exists(child) else []

    def exists(self, name: str) -> bool:
        return (self._path / name).exists()

    def read(self, name: str) -> bytes:
        return (self._path / name).read_bytes()

    def _write(self, name: str, content: bytes) -> None:
        self._path.mkdir(parents=True, exist_ok=True)
        (self._path / name).write_bytes(content)

    def _rename(self, source: str, target: str) -> None:
        source_path = self._path / source
        target_path = self._path / target
        if target_path.exists():
            raise FileExistsError(self.uri_of(target))
        target_path.parent.mkdir(parents=True, exist_ok=True)
        if source_path.is_dir():
            source_path.rename(target_path)
        else:
            # Unlike a rename, a hard link fails if another process created the target first.
            target_path.hardlink_to(source_path)
            source_path.unlink()

    def _delete(self, name: str) -> None:
        path = self._path / name
        with contextlib.suppress(FileNotFoundError):
            if path.is_dir():
                shutil.rmtree(path)
            else:
                path.unlink()


class HadoopFolder(Folder):
    """A folder on HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, root, file_system, jvm):
        super().__init__(root.toString())
        self._root = root
        self._fs = file_system
        self._new_path = jvm.org.apache.hadoop.fs.Path

    def _path(self, name: str):
        return self._new_path(self._root, name)

    def names(self, child: str = ".") -> list[str]:
        if not self.exists(child):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(child))
        )

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._path(name))

    def read(self, name: str) -> bytes:
        with contextlib.closing(self._fs.open(self._path(name))) as stream:
            return bytes(stream.readAllBytes())

    def _write(self, name: str, content: bytes) -> None:
        with contextlib.closing(self._fs.create(self._path(name), False)) as stream:
            stream.write(content)

    def _rename(self, source: str, target: str) -> None:
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            error_type = FileExistsError if self.exists(target) else OSError
            raise error_type(f"could not create {self.uri_of(target)}")

    def _delete(self, name: str) -> None:
        self._fs.delete(self._path(name), True)


def open_folder(spark: SparkSession, path: str) -> Folder:
    """Return the folder that Spark would resolve ``path`` to. It does not have to exist yet."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    root = file_system.makeQualified(hadoop_path)
    if root.toUri().getScheme() == "file":
        return MountedFolder(root.toString(), root.toUri().getPath())
    return HadoopFolder(root, file_system, spark._jvm)
