"""File system operations that the DataFrame API lacks, for any file system Spark supports."""

import re
from collections.abc import Sequence
from contextlib import closing
from functools import cache

from pyarrow import fs
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import lit, replace, url_decode

# Map Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Location:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the absolute path, without scheme and authority."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def qualified(self) -> str:
        """Return the fully qualified path, including scheme and authority."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path with special characters percent-encoded."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path exists and is a folder."""
        return self._files.isDirectory(self._path)

    def count_entries(self) -> int:
        """Count the files and folders directly under this folder."""
        return len(self._files.listStatus(self._path))

    def create_file(self, content: bytes = b"") -> None:
        """Create a small file, by default an empty marker; fails if the file already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(content)

    def claim_for_output(self) -> None:
        """Mark a new or empty folder as wordheft output with a hidden sibling marker file."""
        parent, _, name = self.qualified().rpartition("/")
        marker = Location(self._spark, f"{parent}/.{name}.wordheft")
        if marker.exists():
            return
        if self.exists() and self.count_entries():
            raise FileExistsError(
                f"{self.qualified()} holds data that wordheft did not write"
            )
        marker.create_file()


class OwnedFolder(Location):
    """A folder created by this process, which can therefore safely delete it."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._files.mkdirs(self._path)
        self.path = path

    def remove(self) -> None:
        """Recursively delete the folder."""
        self._files.delete(self._path, True)


def open_filesystem(full_path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified path to an Arrow file system and a path within it.

    Intended for Python tasks on executors, which have no Hadoop client.
    """
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", full_path
    ).groups("")
    filesystem, root = _filesystem_from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, root.rstrip("/") + path


_filesystem_from_uri = cache(fs.FileSystem.from_uri)


def percent_decode(encoded_path: Column) -> Column:
    """Decode a percent-encoded path. Unlike ``url_decode``, this preserves plus signs."""
    return url_decode(replace(encoded_path, lit("+"), lit("%2B")))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def validate_no_path_overlap(
    spark: SparkSession, output: str, inputs: Sequence[str]
) -> None:
    """Raise if the output folder contains or is inside an input, since writes overwrite files."""
    target = Location(spark, output).qualified().rstrip("/") + "/"
    for path in inputs:
        source = Location(spark, path).qualified().rstrip("/") + "/"
        if source.startswith(target) or target.startswith(source):
            raise ValueError(f"output folder {output} overlaps input {path}")
