"""Immutable object storage in a shared folder, read and written from Spark tasks."""

import hashlib
import io
import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

from tripstrata.sources.folder import Folder

# Pickle this module by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 4 * 1024**2
MAX_FILE_NAME_BYTES = 255
TIMEOUT_OPTION = "fs.s3a.connection.timeout"
S3_OPTIONS = {
    "endpoint_override": "fs.s3a.endpoint",
    "region": "fs.s3a.endpoint.region",
    "access_key": "fs.s3a.access.key",
    "secret_key": "fs.s3a.secret.key",
}


class Fingerprint(NamedTuple):
    n_bytes: int
    sha256: str


class ObjectConflictError(Exception):
    """The key already exists with different content, whose fingerprint is `stored`."""

    def __init__(self, key: str, stored: Fingerprint):
        super().__init__(key, stored)
        self.stored = stored


class StorageError(Exception):
    """A read failed in the storage layer. This does not imply that the object is corrupt."""


class StoredObject(io.RawIOBase):
    """A readable object. Read failures raise StorageError, as decoders use OSError for bad data."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self.seek = file.seek
        self.tell = file.tell
        self.close = file.close

    def readable(self) -> bool:
        return True

    def read(self, size: int | None = None) -> bytes:
        try:
            return self._file.read(size)
        except OSError as error:
            raise StorageError(str(error)) from error


@dataclass(frozen=True)
class ObjectFolder:
    """A folder of immutable objects."""

    location: str
    s3_options: dict[str, str | float] = field(default_factory=dict, repr=False)

    def exists(self, key: str) -> bool:
        filesystem, root = self._storage
        return filesystem.get_file_info(f"{root}/{_key_to_path(key)}").is_file

    def open(self, key: str) -> StoredObject:
        filesystem, root = self._storage
        return StoredObject(filesystem.open_input_file(f"{root}/{_key_to_path(key)}"))

    def put(self, key: str, chunks: Iterable[bytes]) -> Fingerprint:
        """Write an object atomically. Writing the same content again is a no-op."""
        filesystem, root = self._storage
        target_path = f"{root}/{_key_to_path(key)}"
        temp_path = f"{posixpath.dirname(target_path)}/.{uuid.uuid4().hex}.draft"
        filesystem.create_dir(posixpath.dirname(target_path))
        try:
            with filesystem.open_output_stream(temp_path, compression=None) as stream:
                fingerprint = _compute_fingerprint(chunks, copy_to=stream)
            if not filesystem.get_file_info(target_path).is_file:
                filesystem.move(temp_path, target_path)
                return fingerprint
            with self.open(key) as stream:
                existing_fingerprint = _compute_fingerprint(iter_chunks(stream))
            if existing_fingerprint != fingerprint:
                raise ObjectConflictError(key, existing_fingerprint)
            return fingerprint
        finally:
            if filesystem.get_file_info(temp_path).is_file:
                filesystem.delete_file(temp_path)

    @cached_property
    def _storage(self) -> tuple[fs.FileSystem, str]:
        scheme, _, path = self.location.partition(":")
        if scheme == "file":
            return fs.LocalFileSystem(), path
        if scheme in ("s3", "s3a"):
            return fs.S3FileSystem(**self.s3_options), path.lstrip("/")
        return fs.FileSystem.from_uri(f"{scheme}:{quote(path, safe='/:@')}")


def get_object_folder(spark: SparkSession, location: str) -> ObjectFolder:
    """Return an ObjectFolder for `location`, using Spark's path resolution and credentials."""
    conf = spark._jsc.hadoopConfiguration()
    options = {
        option: conf.get(key) for option, key in S3_OPTIONS.items() if conf.get(key)
    }
    if conf.get(TIMEOUT_OPTION):
        unit = spark._jvm.java.util.concurrent.TimeUnit.MILLISECONDS
        timeout_seconds = conf.getTimeDuration(TIMEOUT_OPTION, 0, unit) / 1000
        options |= {
            "connect_timeout": timeout_seconds,
            "request_timeout": timeout_seconds,
        }
    return ObjectFolder(Folder(spark, location).location, options)


def iter_chunks(stream: BinaryIO) -> Iterator[bytes]:
    while chunk := stream.read(CHUNK_BYTES):
        yield chunk


def _key_to_path(key: str) -> str:
    """Map a key to a path, replacing overlong or NUL-containing names with a hash and suffix."""
    folder, name = posixpath.split(key)
    if len(name.encode()) <= MAX_FILE_NAME_BYTES and "\0" not in name:
        return key
    digest = hashlib.sha256(name.encode()).hexdigest()
    suffix = name[-40:].replace("\0", "")
    return posixpath.join(folder, f"{digest}~{suffix}")


def _compute_fingerprint(
    chunks: Iterable[bytes], copy_to: BinaryIO | None = None
) -> Fingerprint:
    digest, n_bytes = hashlib.sha256(), 0
    for chunk in chunks:
        digest.update(chunk)
        n_bytes += len(chunk)
        if copy_to is not None:
            copy_to.write(chunk)
    return Fingerprint(n_bytes, digest.hexdigest())
