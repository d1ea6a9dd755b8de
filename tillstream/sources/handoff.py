"""Deliver lines from folders where collectors roll files in place, so the newest may still be open.

<ready>/lines/P/    lines published by delivery run P
<ready>/staged/P/   the same lines, staged until their files are recorded in the manifest
<ready>/files/      manifest with one record per delivered file
"""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import struct, substring_index, unix_micros

from tillstream.sources.files import (
    list_files,
    escape_glob,
    make_folder,
    read_folder,
    resolve,
)
from tillstream.sources.keyed_table import KeyedTable

READY_SCHEMA = "folder STRING, file_name STRING, line STRING"

_FILE_KEYS = ["file_id", "folder", "file_name"]
_MANIFEST_SCHEMA = "file_id BIGINT, folder STRING, file_name STRING"
_PARENT_FOLDER_EXPR = "left(path, length(path) - length(file_name) - 1) AS folder"


def read_rolled_folders(spark: SparkSession, root: str) -> DataFrame:
    """List the files under `root` in the `handoff_files` schema, with `path` replacing the text."""
    return list_files(spark, [root]).selectExpr(
        # Collectors number their files sequentially; the number breaks ties in modification time.
        r"coalesce(try_cast(regexp_extract(file_name, r'(\d+)\D*$') AS BIGINT), 0) AS file_id",
        _PARENT_FOLDER_EXPR,
        "file_name",
        "modified_at",
        "path",
    )


def filter_finished_files(files_df: DataFrame) -> DataFrame:
    """Exclude the latest file in each folder. Empty files can also count as the latest."""
    latest_df = (
        files_df.groupBy("folder")
        .agg(F.max(struct("modified_at", "file_id", "file_name")).alias("file"))
        .select("folder", "file.file_id", "file.file_name")
    )
    return files_df.join(latest_df, _FILE_KEYS, "left_anti")


def deliver_finished_files(files_df: DataFrame, ready_folder: str) -> None:
    """Append the lines of finished files that have not been delivered yet to `ready_folder`.

    Each run stages its lines, records their files in the manifest, and then publishes the lines
    atomically. If a run is interrupted just before publishing, the next run completes that step.
    """
    spark = files_df.sparkSession
    manifest = KeyedTable(spark, f"{ready_folder}/files", _MANIFEST_SCHEMA, _FILE_KEYS)
    _publish_staged(spark, ready_folder, manifest.latest_note())
    finished_df = filter_finished_files(files_df.drop("file_text"))
    pending_df = finished_df.join(
        manifest.lookup(finished_df), _FILE_KEYS, "left_anti"
    ).persist()
    try:
        min_modified_micros = pending_df.select(
            unix_micros(F.min("modified_at"))
        ).first()[0]
        if min_modified_micros is None:
            return
        if "path" in files_df.columns:
            lines_df = _read_lines_from_paths(pending_df)
        else:
            # This filter is pushed down to the scan, which avoids reading the text of older files.
            recent_df = files_df.filter(
                f"modified_at >= timestamp_micros({min_modified_micros})"
            )
            lines_df = _split_text_into_lines(
                recent_df.join(pending_df, _FILE_KEYS, "left_semi")
            )
        run_id = uuid.uuid4().hex
        lines_df.write.parquet(f"{ready_folder}/staged/{run_id}")
        manifest.upsert(pending_df, note=run_id)
        _publish_staged(spark, ready_folder, run_id)
    finally:
        pending_df.unpersist()


def read_ready(spark: SparkSession, ready_folder: str) -> DataFrame:
    """Read all lines delivered so far."""
    return read_folder(spark, f"{ready_folder}/lines", READY_SCHEMA)


def stream_ready(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the delivered lines. A delivery run is never split across micro-batches."""
    make_folder(spark, f"{folder}/lines")
    return spark.readStream.schema(READY_SCHEMA).parquet(
        f"{folder}/lines", recursiveFileLookup=True
    )


def _split_text_into_lines(files_df: DataFrame) -> DataFrame:
    """Explode `file_text` into lines, keeping blank lines but ignoring a trailing newline."""
    body = r"if(endswith(file_text, '\n'), left(file_text, length(file_text) - 1), file_text)"
    non_empty_df = files_df.filter("file_text != ''")
    return non_empty_df.selectExpr(
        "folder", "file_name", rf"explode(split({body}, r'\n')) AS line"
    )


def _read_lines_from_paths(files_df: DataFrame) -> DataFrame:
    """Read the lines of the listed files. Files are read in splits, so they can be any size.

    Collecting the paths is safe because the listing was produced on the driver.
    """
    paths = [escape_glob(path) for (path,) in files_df.select("path").collect()]
    lines_df = files_df.sparkSession.read.schema("line STRING").text(
        paths, lineSep="\n"
    )
    return (
        lines_df.selectExpr(
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path", "line"
        )
        .withColumn("file_name", substring_index("path", "/", -1))
        .selectExpr(_PARENT_FOLDER_EXPR, "file_name", "line")
    )


def _publish_staged(spark: SparkSession, ready_folder: str, run_id: str) -> None:
    filesystem, staged_path = resolve(spark, f"{ready_folder}/staged/{run_id}")
    if run_id and filesystem.exists(staged_path):
        make_folder(spark, f"{ready_folder}/lines")
        if not filesystem.rename(
            staged_path, resolve(spark, f"{ready_folder}/lines/{run_id}")[1]
        ):
            raise OSError(f"could not deliver {staged_path.toString()}")
