"""Write new zip exports that contain a subset of the landed archives' contents."""

import shutil
import zipfile
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from answerlake.file_tasks import column_ddl, map_files, repartition_by_file_size
from answerlake.functions.paths import PROJECT_LIST_FILE
from answerlake.sinks.objects import open_object, open_target
from answerlake.sinks.versions import VersionedTable
from answerlake.sources.archives import open_zip
from answerlake.storage import TaskFolder, materialize


def write_zips(records: DataFrame, members: DataFrame, location: str) -> DataFrame:
    """Write one zip per ``archive_id`` into a new version folder under ``location``.

    Each zip's project list is built from its ``records`` (``record_pos``, ``json``), in order. Its
    ``members`` are copied byte for byte from the source zip. Both are streamed through the task
    row by row and never collected in memory. The result lists the new zips and can be passed to
    ``list_members``.
    """
    member_rows = members.select("archive_id", "location", "member_pos", "n_bytes")
    record_rows = records.select(
        "archive_id", "record_pos", "json", length("json").alias("n_bytes")
    )
    df = materialize(record_rows.unionByName(member_rows, allowMissingColumns=True))
    partitioned_df = repartition_by_file_size(df, "archive_id")
    sorted_df = partitioned_df.sortWithinPartitions(
        "archive_id", "member_pos", "record_pos"
    )
    schema = f"{column_ddl(df, 'archive_id')}, location STRING, n_bytes BIGINT"
    with VersionedTable(df.sparkSession, location).add_files() as version_location:
        folder = open_target(df, version_location)
        return materialize(
            map_files(
                sorted_df, lambda rows: _write_zip_partition(rows, folder), schema
            )
        )


def _write_zip_partition(rows: Iterator[dict], folder: TaskFolder) -> Iterator[dict]:
    filesystem, base_path = folder.open()
    for archive_id, archive_rows in groupby(rows, itemgetter("archive_id")):
        name = f"{str(archive_id).removesuffix('.zip')}.zip"
        with open_object(filesystem, base_path, name) as file:
            with zipfile.ZipFile(file, "w") as target:
                for source_location, source_rows in groupby(
                    archive_rows, itemgetter("location")
                ):
                    if source_location is None:
                        _write_project_list(target, source_rows)
                    else:
                        _copy_members(target, source_location, source_rows)
            n_bytes = file.tell()
        yield {
            "archive_id": archive_id,
            "location": folder.location_of(name),
            "n_bytes": n_bytes,
        }


def _write_project_list(target: zipfile.ZipFile, records: Iterator[dict]) -> None:
    entry = zipfile.ZipInfo(PROJECT_LIST_FILE)
    entry.compress_type = zipfile.ZIP_DEFLATED
    with target.open(entry, "w", force_zip64=True) as writer:
        for position, record in enumerate(records):
            writer.write((b"," if position else b"[") + record["json"].encode())
        writer.write(b"]")


def _copy_members(
    target: zipfile.ZipFile, location: str, members: Iterator[dict]
) -> None:
    with open_zip(location) as source:
        for entry in (source.infolist()[member["member_pos"]] for member in members):
            new_entry = zipfile.ZipInfo(entry.filename, entry.date_time)
            new_entry.compress_type, new_entry.file_size = (
                entry.compress_type,
                entry.file_size,
            )
            with source.open(entry) as reader, target.open(new_entry, "w") as writer:
                shutil.copyfileobj(reader, writer)
