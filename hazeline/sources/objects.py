"""Object stores: the operator's source store for sensor files, and the bronze directory they are copied to.

Spark's built-in file sources skip empty and hidden files and cannot write a file under a given name,
so listing, reading and copying run on executors through Arrow's file systems.
"""

import hashlib
import os
import posixpath
import re
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Protocol
from urllib.parse import unquote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from hazeline.parallel import repartition_for_compute
from hazeline.sources.paths import RETIRED_DIR

Batches = Iterator[pa.RecordBatch]
# Parses an object into record batches, given its key and an open file.
Parser = Callable[[str, pa.NativeFile], Batches]

# Each object requires a round trip to storage, so a task runs several transfers concurrently.
_TRANSFERS_PER_TASK = 4
_OBJECTS_PER_BATCH = 64
_KEYS_PER_BATCH = 10_000
_READ_AHEAD_BYTES = 256 << 10
_BYTES_PER_BATCH = 1 << 20

# Characters that must be escaped in a file name: those that hide a file from Spark or that Hadoop
# interprets as a glob, and a percent sign that could be mistaken for an escape sequence.
_UNSAFE_PATH_PATTERN = re.compile(
    r"^[_.]|[\x00-\x1f:*?\[\]{}\\]|%(?=[-=]|[0-9A-Fa-f]{2})"
)
_HIDDEN_PATH_PATTERN = re.compile(r"(^|/)[_.]")
_EMPTY_NAME_MARKER = "%-"
_NAME_CONTINUATION_MARKER = "%=/="
_NO_EXTENSION_SUFFIX = "%-.bin"
_MAX_NAME_BYTES = 240


def _escape_name(name: str, is_file: bool) -> str:
    """Escape a path segment. File names always contain a dot and directory names never do, so keys `a` and `a/b` cannot collide."""
    head = ""
    tail = (
        _UNSAFE_PATH_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", name)
        or _EMPTY_NAME_MARKER
    )
    tail = tail if is_file else tail.replace(".", "%2E")
    while len(tail.encode()) > _MAX_NAME_BYTES:
        head = head + tail[:40].replace(".", "%2E") + _NAME_CONTINUATION_MARKER
        tail = tail[40:]
    return head + tail + (_NO_EXTENSION_SUFFIX if is_file and "." not in tail else "")


def prefix_to_path(prefix: str) -> str:
    """Convert a key prefix, which must be empty or end in a slash, to a relative directory path."""
    return "".join(
        f"{_escape_name(name, is_file=False)}/" for name in prefix.split("/")[:-1]
    )


def key_to_path(key: str) -> str:
    """Convert an object key to a relative path. Only unsafe keys, such as those with `..` or `//`, are changed."""
    parent, separator, name = key.rpartition("/")
    return prefix_to_path(parent + separator) + _escape_name(name, is_file=True)


def path_to_key(path: str) -> str:
    """Convert a relative path back to its object key. Inverse of `key_to_path`."""
    return unquote(
        path.removesuffix(_NO_EXTENSION_SUFFIX)
        .replace(_NAME_CONTINUATION_MARKER, "")
        .replace(_EMPTY_NAME_MARKER, "")
    )


def _is_foreign_path(path: str) -> bool:
    """Return whether this is a valid file path that no key maps to, so only an external tool could have written it."""
    is_valid = (
        not _HIDDEN_PATH_PATTERN.search(path)
        and "\0" not in path
        and all(0 < len(segment.encode()) < 256 for segment in path.split("/"))
    )
    return is_valid and key_to_path(path_to_key(path)) != path


class ObjectSource(Protocol):
    """A store that objects can be listed and read from."""

    def keys(self, prefix: str) -> DataFrame:
        """List the `object_key` of every object under a directory prefix, excluding directory markers."""

    def with_content(self, keys_df: DataFrame) -> DataFrame:
        """Add a `content` column with the bytes of the object identified by `object_key`."""


@dataclass(frozen=True)
class TableStore:
    """An object store backed by a table, with keys in `object_key` and text content in `body`."""

    objects: DataFrame

    def keys(self, prefix: str) -> DataFrame:
        key = col("object_key")
        return self.objects.filter(key.startswith(prefix) & ~key.endswith("/")).select(
            key
        )

    def with_content(self, keys_df: DataFrame) -> DataFrame:
        contents_df = self.objects.select(
            "object_key", col("body").cast("binary").alias("content")
        )
        return repartition_for_compute(
            contents_df.join(keys_df, "object_key"), "object_key"
        )


@dataclass(frozen=True)
class FolderStore:
    """An object store backed by files under `root`, which must be accessible from every executor.

    A file's relative path is its key. In an `escaped` store, such as bronze, the path is `key_to_path(key)`,
    so that no key can resolve outside the root or be treated as hidden by Spark.
    """

    spark: SparkSession
    root: str
    escaped: bool = False

    def keys(self, prefix: str) -> DataFrame:
        prefix_df = self.spark.range(1, numPartitions=1).select(
            lit(prefix).alias("prefix")
        )
        entries_df = prefix_df.mapInArrow(
            self._in_task(_Folder.list_prefixes), "path string, is_file boolean"
        )
        # Repartition at each of the first two directory levels, such as day and device, to parallelize the listing.
        entries_df = repartition_for_compute(entries_df, "path").mapInArrow(
            self._in_task(_Folder.list_one_level), entries_df.schema
        )
        return repartition_for_compute(entries_df, "path").mapInArrow(
            self._in_task(_Folder.list_keys), "object_key string"
        )

    def parse(self, keys_df: DataFrame, parser: Parser, schema: str) -> DataFrame:
        """Parse the objects identified by `object_key` into rows. Objects do not need to fit in memory."""
        parse_fn = partial(_Folder.parse, parser=parser)
        return repartition_for_compute(keys_df.select("object_key")).mapInArrow(
            self._in_task(parse_fn), schema
        )

    def with_content(self, keys_df: DataFrame) -> DataFrame:
        schema = f"{keys_df.schema.toDDL()}, content binary"
        return repartition_for_compute(keys_df, "object_key").mapInArrow(
            self._in_task(_Folder.read), schema
        )

    def put_new(self, objects_df: DataFrame) -> int:
        """Write each row's `content` under its `object_key` and return the input row count.

        Existing objects are never overwritten, and an object becomes visible only once fully written,
        so a retried task skips the objects it already wrote. Any I/O error fails the job.
        """
        counts_df = objects_df.select("object_key", "content").mapInArrow(
            self._in_task(_Folder.write), "objects long"
        )
        return counts_df.agg(F.sum("objects")).first()[0] or 0

    def retire(self, keys_df: DataFrame, batch_name: str) -> None:
        """Move the objects identified by `object_key` to the `_retired` directory. Idempotent per batch name."""
        retire_fn = partial(_Folder.retire, folder=f"{RETIRED_DIR}/{batch_name}")
        repartition_for_compute(keys_df.select("object_key")).mapInArrow(
            self._in_task(retire_fn), "object_key string"
        ).count()

    def _in_task(
        self, operation: Callable[["_Folder", Batches], Batches]
    ) -> Callable[[Batches], Batches]:
        root, escaped = self.root, self.escaped
        return lambda batches: operation(_Folder(root, escaped), batches)


class _Folder:
    """A per-task file system client for a `FolderStore`."""

    def __init__(self, root: str, escaped: bool):
        if root.startswith("file:") or "://" not in root:
            self.files = fs.LocalFileSystem()
            base = posixpath.abspath(re.sub(r"^file:(//)?", "", root))
        else:
            self.files, base = fs.FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", root))
        self.base = base.rstrip("/")
        self.escaped = escaped
        # Readers ignore this staging directory because of its leading underscore.
        self.drafts = f"{self.base}/_incoming"

    def list_prefixes(self, batches: Batches) -> Batches:
        for batch in batches:
            for prefix in batch["prefix"].to_pylist():
                folder = f"{self.base}/{prefix_to_path(prefix) if self.escaped else prefix}".removesuffix(
                    "/"
                )
                yield from self.list_one_level(
                    [pa.record_batch({"path": [folder], "is_file": [False]})]
                )

    def list_one_level(self, batches: Batches) -> Batches:
        entries = self._expand(batches, recursive=False)
        while chunk := list(islice(entries, _KEYS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk, strict=True)), ["path", "is_file"])

    def list_keys(self, batches: Batches) -> Batches:
        paths = (
            path[len(self.base) + 1 :]
            for path, is_file in self._expand(batches, recursive=True)
            if is_file
        )
        visible_paths = (
            path for path in paths if not _HIDDEN_PATH_PATTERN.search(path)
        )
        keys = (
            (
                path if _is_foreign_path(path) else path_to_key(path)
                for path in visible_paths
            )
            if self.escaped
            else paths
        )
        while chunk := list(islice(keys, _KEYS_PER_BATCH)):
            yield pa.record_batch({"object_key": chunk})

    def parse(self, batches: Batches, parser: Parser) -> Batches:
        keys = (key for batch in batches for key in batch["object_key"].to_pylist())
        buffered_batches, buffered_bytes = [], 0
        with ThreadPoolExecutor(_TRANSFERS_PER_TASK) as pool:
            while chunk := list(islice(keys, _OBJECTS_PER_BATCH)):
                for key, file in zip(
                    chunk, pool.map(self._open_ahead, chunk), strict=True
                ):
                    with file:
                        for parsed_batch in parser(key, file):
                            buffered_batches.append(parsed_batch)
                            buffered_bytes += parsed_batch.get_total_buffer_size()
                            if buffered_bytes >= _BYTES_PER_BATCH:
                                yield pa.concat_batches(buffered_batches)
                                buffered_batches, buffered_bytes = [], 0
        if buffered_batches:
            yield pa.concat_batches(buffered_batches)

    def retire(self, batches: Batches, folder: str) -> Batches:
        for batch in batches:
            for key in batch["object_key"].to_pylist():
                target_path = f"{self.base}/{folder}/{key_to_path(key)}"
                if not self.files.get_file_info(target_path).is_file:
                    self.files.create_dir(posixpath.dirname(target_path))
                    self.files.move(self._stored_path(key), target_path)
            yield batch

    def read(self, batches: Batches) -> Batches:
        with ThreadPoolExecutor(_TRANSFERS_PER_TASK) as pool:
            for batch in batches:
                for offset in range(0, len(batch), _OBJECTS_PER_BATCH):
                    chunk = batch.slice(offset, _OBJECTS_PER_BATCH)
                    contents = pool.map(self._read_one, chunk["object_key"].to_pylist())
                    yield chunk.append_column(
                        "content", pa.array(contents, pa.binary())
                    )

    def write(self, batches: Batches) -> Batches:
        self.files.create_dir(self.drafts)
        write_object = partial(self._write_one, TaskContext.get().attemptNumber())
        with ThreadPoolExecutor(_TRANSFERS_PER_TASK) as pool:
            for batch in batches:
                results = list(
                    pool.map(
                        write_object, batch["object_key"].to_pylist(), batch["content"]
                    )
                )
                yield pa.record_batch({"objects": [len(results)]})

    def _path(self, key: str) -> str:
        return f"{self.base}/{key_to_path(key) if self.escaped else key}"

    def _stored_path(self, key: str) -> str:
        """Resolve an object's path. Objects that an external tool wrote to an escaped store use the unescaped key."""
        path = self._path(key)
        unescaped_path = f"{self.base}/{key}"
        return (
            unescaped_path
            if path != unescaped_path
            and _is_foreign_path(key)
            and self.files.get_file_info(unescaped_path).is_file
            else path
        )

    def _expand(self, batches: Batches, recursive: bool) -> Iterator[tuple[str, bool]]:
        for batch in batches:
            for path, is_file in zip(
                batch["path"].to_pylist(), batch["is_file"].to_pylist(), strict=True
            ):
                yield from [(path, True)] if is_file else self._entries(path, recursive)

    def _entries(self, folder: str, recursive: bool) -> Iterator[tuple[str, bool]]:
        """List a directory. Local or mounted directories are listed lazily; for other stores, Arrow returns all entries at once."""
        if not isinstance(self.files, fs.LocalFileSystem):
            file_infos = self.files.get_file_info(
                fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
            )
            yield from ((entry.path, entry.is_file) for entry in file_infos)
        elif self.files.get_file_info(folder).type == fs.FileType.Directory:
            with os.scandir(folder) as entries:
                for entry in entries:
                    if recursive and entry.is_dir():
                        yield from self._entries(entry.path, recursive)
                    else:
                        yield entry.path, entry.is_file()

    def _open_ahead(self, key: str) -> pa.NativeFile:
        file = self.files.open_input_file(self._stored_path(key))
        if file.size() > _READ_AHEAD_BYTES:
            return file
        with file:
            return pa.BufferReader(file.read_buffer())

    def _read_one(self, key: str) -> bytes:
        with self.files.open_input_file(self._stored_path(key)) as file:
            return file.read()

    def _write_one(
        self, attempt_number: int, key: str, content: pa.BinaryScalar
    ) -> None:
        target_path = self._stored_path(key)
        if self.files.get_file_info(target_path).is_file:
            return
        # Concurrent attempts of a task use separate staging files. A restarted run overwrites the leftover file.
        staging_path = (
            f"{self.drafts}/{hashlib.sha256(key.encode()).hexdigest()}-{attempt_number}"
        )
        try:
            with self.files.open_output_stream(staging_path, compression=None) as file:
                file.write(content.as_buffer())
            self.files.create_dir(posixpath.dirname(target_path))
            self.files.move(staging_path, target_path)
        except OSError:
            if self.files.get_file_info(staging_path).is_file:
                self.files.delete_file(staging_path)
            raise
