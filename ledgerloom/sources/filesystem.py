"""Directory listing, renaming and small-file I/O on any file system Spark is configured for."""

import copy
import hashlib
import re
from collections.abc import Iterator, Sequence
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


class DirectoryEntry(NamedTuple):
    """A file or folder in a directory listing."""

    name: str
    size: int
    is_folder: bool
    modified_at: datetime


def escape_glob(path: str) -> str:
    """Escape characters that Spark's readers would interpret as glob syntax."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def paths_to_glob(paths: Sequence[str]) -> str:
    """Build a glob pattern matching exactly these fully qualified paths, which must share a file system."""
    roots, rel_paths = zip(
        *(re.fullmatch(r"([^/]+(?://[^/]*)?)/(.*)", path).groups() for path in paths)
    )
    if len(set(roots)) > 1:
        raise ValueError(
            f"One pattern can't cover the file systems {', '.join(sorted(set(roots)))}"
        )
    return (
        roots[0]
        + "/{"
        + ",".join(escape_glob(rel_path).replace(",", "\\,") for rel_path in rel_paths)
        + "}"
    )


def create_file_stream_reader(
    spark: SparkSession, schema: StructType | str, files_per_batch: int | None
) -> DataStreamReader:
    """Create a stream reader for files of any age. By default, Spark skips those over a week older than the newest."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def is_hidden(name: str) -> bool:
    """Check whether Spark's readers treat this file name as hidden and skip it."""
    return name.startswith(("_", "."))


def resolve_readable_path(path: str) -> tuple[str, dict[str, str]]:
    """Return a Spark-readable path for a file or folder, and the session settings required to read it.

    Spark skips names that start with an underscore or a dot, and Hadoop checksum file names can't contain a
    colon. Such paths are mounted under a safe name through ViewFs; nothing is moved or copied.
    """
    name = path.rpartition("/")[2]
    if not is_hidden(name) and ":" not in name:
        return path, {}
    mount_table = "view" + hashlib.sha256(path.encode()).hexdigest()[:32]
    settings = {f"fs.viewfs.mounttable.{mount_table}.link./mounted": quote(path, "/:")}
    if ":" in name:
        settings["fs.file.impl"] = "org.apache.hadoop.fs.RawLocalFileSystem"
    return f"viewfs://{mount_table}/mounted", settings


class Folder:
    """A folder on a Hadoop-compatible file system. Paths passed to its methods are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._hadoop_path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(location).toString().rstrip("/")

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def subfolder(self, name: str) -> "Folder":
        folder = copy.copy(self)
        folder.path = self.child(name)
        return folder

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._locate(name))

    def entries(self) -> list[DirectoryEntry]:
        """List the direct children, sorted by name in code-point order."""
        if not self.exists():
            raise FileNotFoundError(f"There is no folder {self.path}")
        return sorted(
            DirectoryEntry(
                status.getPath().getName(),
                status.getLen(),
                status.isDirectory(),
                datetime.fromtimestamp(
                    status.getModificationTime() / 1000, timezone.utc
                ),
            )
            for status in self._fs.listStatus(self._locate(""))
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last child name, in sort order, that matches a glob pattern."""
        matches = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        return matches[-1].getPath().getName() if matches else None

    def total_size(self, name: str) -> int:
        return self._fs.getContentSummary(self._locate(name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def blocks(self, name: str, chunk_size: int = 4096) -> Iterator[bytes]:
        """Lazily yield a file's bytes in chunks, starting at the beginning."""
        stream = self._fs.open(self._locate(name))
        try:
            while chunk := bytes(stream.readNBytes(chunk_size)):
                yield chunk
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        self.write_bytes(name, text.encode())

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._locate(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move(self, name: str, target: str) -> None:
        """Rename a child to the full path `target`, on the same file system. Never overwrites."""
        destination = self._hadoop_path(target)
        if self._fs.exists(destination):
            raise FileExistsError(target)
        self._fs.mkdirs(destination.getParent())
        # A local file with a colon in its name has no checksum file to move, so use the raw file system.
        fs = (
            self._fs.getRawFileSystem()
            if ":" in name and self._fs.getScheme() == "file"
            else self._fs
        )
        if not fs.rename(self._locate(name), destination):
            raise OSError(f"Could not move {self.child(name)} to {target}")

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))
