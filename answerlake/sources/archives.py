"""Read zipped exports in parallel without extracting them to disk.

:func:`list_members` returns one metadata row per member, including the *location* of its zip. Jobs
filter, join and rank those rows before tasks open the zips and read the selected members, so zip
contents are never shuffled. A large zip is split into *parts* (ranges of members handled by
different tasks), and a large JSON member into *pieces* (chunks of records). Neither zips nor
members have a size limit.

Session settings:

* ``spark.answerlake.zip.partBytes``: target uncompressed size of a part (default 64 MiB);
* ``spark.answerlake.zip.pieceBytes``: target text size of a piece (default 8 MiB);
* ``spark.answerlake.zip.detectEncoding``: whether JSON members may have a byte-order mark or be
  encoded as UTF-16 or UTF-32 (default false).
"""

import hashlib
import io
import json
import uuid
import zipfile
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, min_by, sha2

from answerlake.file_tasks import column_ddl, map_files, repartition_by_file_size
from answerlake.functions.paths import is_file, is_unsafe_path, normalize_path
from answerlake.model import MEMBER_ORDER
from answerlake.operators.problems import mark_problem
from answerlake.operators.skew import skew_join
from answerlake.sources.json_pieces import pieces, iter_raw_records
from answerlake.storage import materialize, open_file, staging_folder

# The columns a task needs to locate a member.
MEMBER_ADDRESS = (*MEMBER_ORDER, "path", "location", "part", "n_bytes")

_ENTRY_SCHEMA = "member_pos INT, path STRING, location STRING, part INT, n_bytes BIGINT, is_last BOOLEAN"
_VALIDATION_SCHEMA = "sha256 STRING, problem STRING, evidence STRING"
_DEFAULT_SETTINGS = {
    "partBytes": 64 << 20,
    "pieceBytes": 8 << 20,
    "detectEncoding": False,
}
_READ_BYTES = 256 << 10


class StorageError(Exception):
    """Raised when storage I/O fails while reading a zip. Does not imply that the zip is corrupt."""


def list_members(archives: DataFrame, with_digests: bool = False) -> DataFrame:
    """Return a materialized DataFrame with the ``MEMBER_ADDRESS`` of every zip entry.

    ``archives`` has ``archive_id`` and either ``location`` and ``n_bytes``, or the zip bytes in
    ``content``, which are staged once in the shared folder. ``member_pos`` is the index in the
    zip's central directory, and ``is_last`` is false if a later entry has the same path.
    ``with_digests`` populates ``sha256``.

    A zip is valid if it and all its members are readable. An invalid zip produces a single row
    with the problem 'invalid_zip'. The task that lists a zip validates its first part, and other
    tasks validate the rest.
    """
    part_bytes = _get_setting(archives, "partBytes")

    def list_entries(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            for entry in _read_or_mark_invalid(
                lambda: _list_zip_entries(row["location"], part_bytes, with_digests)
            ):
                yield {"archive_id": row["archive_id"], **entry}

    def validate_member(
        archive: zipfile.ZipFile, entry: zipfile.ZipInfo, _row: dict
    ) -> list[dict]:
        return _read_or_mark_invalid(
            lambda: [{"sha256": _verify_member(archive, entry, with_digests)}]
        )

    schema = (
        f"{column_ddl(archives, 'archive_id')}, {_ENTRY_SCHEMA}, {_VALIDATION_SCHEMA}"
    )
    members = materialize(_map_archive_files(archives, list_entries, schema))
    unvalidated = members.filter("part > 0").drop("sha256", "problem", "evidence")
    if unvalidated.isEmpty():
        return members
    validated = materialize(
        map_members(unvalidated, validate_member, _VALIDATION_SCHEMA)
    )
    failures = validated.filter("problem IS NOT NULL").groupBy("archive_id", "problem")
    invalid_archives = failures.agg(min_by("evidence", "member_pos").alias("evidence"))
    entries = members.filter("part IS NULL OR part = 0").unionByName(validated)
    remaining_entries = skew_join(
        entries, invalid_archives, ["archive_id"], "left_anti"
    )
    return materialize(
        remaining_entries.unionByName(invalid_archives, allowMissingColumns=True)
    )


def read_members(members: DataFrame) -> DataFrame:
    """Load JSON members as ``archive_id``, ``member_pos``, ``path`` and the text ``content``.

    A large member is split into several rows, each holding a JSON array of consecutive records;
    ``first_record`` is the index of the first. Undecodable bytes, or a large member that is not an
    array of objects, produce a single row with null content, treated as an unreadable file.
    """
    piece_bytes = _get_setting(members, "pieceBytes")
    detect_encoding = _get_setting(members, "detectEncoding")

    def load_member(
        archive: zipfile.ZipFile, entry: zipfile.ZipInfo, _row: dict
    ) -> Iterator[dict]:
        def open_text() -> io.TextIOWrapper:
            member = archive.open(entry)
            encoding = (
                json.detect_encoding(member.peek(4)) if detect_encoding else "utf-8"
            )
            return io.TextIOWrapper(member, encoding, newline="")

        try:
            if entry.file_size <= piece_bytes:
                chunks = [(0, open_text().read())]
            else:
                # Validate the whole member first: an error at the very end invalidates all of it.
                deque(iter_raw_records(open_text(), piece_bytes), maxlen=0)
                chunks = pieces(iter_raw_records(open_text(), piece_bytes), piece_bytes)
        except (ValueError, RecursionError):
            chunks = [(0, None)]
        return (
            {"first_record": offset, "content": content} for offset, content in chunks
        )

    loaded = map_members(
        members.select(*MEMBER_ADDRESS), load_member, "first_record INT, content STRING"
    )
    return loaded.select(*MEMBER_ORDER, "path", "first_record", "content")


def map_members(
    members: DataFrame,
    func: Callable[[zipfile.ZipFile, zipfile.ZipInfo, dict], Iterable[dict]],
    extra_schema: str,
) -> DataFrame:
    """Flat-map ``func(archive, entry, row)`` over members, merging each result into its input row.

    ``extra_schema`` is the DDL for the new columns. All members of a part go to the same task.
    """

    def process_partition(rows: Iterator[dict]) -> Iterator[dict]:
        for location, archive_rows in groupby(rows, itemgetter("location")):
            with open_zip(location) as archive:
                for row in archive_rows:
                    for result in func(
                        archive, archive.infolist()[row["member_pos"]], row
                    ):
                        yield {**row, **result}

    partitioned_df = repartition_by_file_size(
        members, "archive_id", "part"
    ).sortWithinPartitions(*MEMBER_ORDER)
    input_fields = (column_ddl(members, name) for name in members.columns)
    return map_files(
        partitioned_df, process_partition, ", ".join([*input_fields, extra_schema])
    )


def select_file_members(members: DataFrame) -> DataFrame:
    """Select the members to write as files, keeping the error rows for invalid zips.

    ``target`` is the normalized output path. Directory entries are excluded. Paths that could
    escape the output folder, or that resolve to the folder itself, are marked 'unsafe_path'.
    """
    path = col("path")
    files = members.filter(is_file(path) | isnotnull("problem"))
    with_target = files.withColumn("target", normalize_path(path))
    return mark_problem(
        with_target, is_unsafe_path(path) | (col("target") == ""), "unsafe_path"
    )


def filter_archives(archives: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the zips whose ``archive_id`` is in ``ids``, keeping their bytes out of the join.

    If the zips are stored inline as ``content``, only the min-max range of those ids is read.
    """
    if "content" in archives.columns:
        min_id, max_id = ids.agg(F.min("archive_id"), F.max("archive_id")).first()
        in_range = archives.filter(col("archive_id").between(min_id, max_id))
        schema = (
            f"{column_ddl(archives, 'archive_id')}, location STRING, n_bytes BIGINT"
        )
        archives = materialize(_map_archive_files(in_range, iter, schema))
    return archives.join(ids, "archive_id", "left_semi")


def archive_digests(archives: DataFrame) -> DataFrame:
    """Return ``archive_id`` and the SHA-256 ``digest`` of each zip's raw bytes."""
    if "content" in archives.columns:
        return archives.select("archive_id", sha2("content", 256).alias("digest"))

    def compute_digests(rows: Iterator[dict]) -> Iterator[dict]:
        for row in rows:
            with open_file(row["location"]) as file:
                yield {**row, "digest": hashlib.file_digest(file, "sha256").hexdigest()}

    schema = f"{column_ddl(archives, 'archive_id')}, digest STRING"
    return _map_archive_files(archives, compute_digests, schema)


@contextmanager
def open_zip(location: str) -> Iterator[zipfile.ZipFile]:
    """Open a zip in a task, reading only its central directory and the requested members."""
    with _wrap_storage_errors():
        file = open_file(location)
    with file:
        yield zipfile.ZipFile(io.BufferedReader(_StorageReader(file), _READ_BYTES))


class _StorageReader(io.RawIOBase):
    """A file wrapper that raises ``StorageError`` to distinguish I/O failures from corrupt zips."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("seek before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = min(len(buffer), self._size - self._position)
        with _wrap_storage_errors():
            data = self._file.read_at(n_bytes, self._position) if n_bytes > 0 else b""
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


@contextmanager
def _wrap_storage_errors() -> Iterator[None]:
    try:
        yield
    except OSError as error:
        raise StorageError(str(error)) from error


def _get_setting(df: DataFrame, name: str) -> int:
    value = df.sparkSession.conf.get(f"spark.answerlake.zip.{name}", None)
    return _DEFAULT_SETTINGS[name] if value is None else json.loads(value)


def _map_archive_files(
    archives: DataFrame, func: Callable[[Iterator[dict]], Iterable[dict]], schema: str
) -> DataFrame:
    """Apply ``map_files`` to the ``archive_id``, ``location`` and ``n_bytes`` of each zip.

    Zips passed as ``content`` are staged to storage in the same step, because a separate step
    would need a second Python worker per task.
    """
    if "content" not in archives.columns:
        partitioned_df = repartition_by_file_size(
            archives.select("archive_id", "location", "n_bytes"), "archive_id"
        )
        return map_files(partitioned_df, func, schema)
    folder = staging_folder(archives.sparkSession)

    def stage_archives(rows: Iterator[dict]) -> Iterator[dict]:
        filesystem, base_path = folder.open()
        for row in rows:
            name = uuid.uuid4().hex
            with filesystem.open_output_stream(f"{base_path}/{name}") as file:
                n_bytes = file.write(row.pop("content"))
            yield {**row, "location": folder.location_of(name), "n_bytes": n_bytes}

    inline_archives = archives.select("archive_id", "content")
    return map_files(inline_archives, lambda rows: func(stage_archives(rows)), schema)


def _list_zip_entries(location: str, part_bytes: int, with_digests: bool) -> list[dict]:
    rows, cumulative_bytes = [], 0
    with open_zip(location) as archive:
        for position, entry in enumerate(archive.infolist()):
            part = cumulative_bytes // part_bytes
            cumulative_bytes += entry.file_size
            rows.append(
                {
                    "member_pos": position,
                    "path": entry.filename,
                    "location": location,
                    "part": part,
                    "n_bytes": entry.file_size,
                    "is_last": archive.getinfo(entry.filename) is entry,
                    "sha256": (
                        None if part else _verify_member(archive, entry, with_digests)
                    ),
                }
            )
    return rows


def _verify_member(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, with_digest: bool
) -> str | None:
    """Fully decompress a member to verify its integrity, optionally returning its SHA-256."""
    with archive.open(entry) as member:
        if with_digest:
            return hashlib.file_digest(member, "sha256").hexdigest()
        while member.read(_READ_BYTES):
            pass
    return None


def _read_or_mark_invalid(read: Callable[[], list[dict]]) -> list[dict]:
    # Corrupt data can raise almost any exception from the zip reader or its codecs.
    try:
        return read()
    except (MemoryError, StorageError):
        raise
    except Exception as error:
        return [{"problem": "invalid_zip", "evidence": repr(error)}]
