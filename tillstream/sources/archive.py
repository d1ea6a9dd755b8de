"""Raw archive of all received lines, stored unparsed as text and partitioned by UTC date and hour.

    <root>/live/archive_date=D/archive_hour=H/roll=N/        one ingest write (a "roll")
    <root>/compacted/archive_date=D/archive_hour=H/roll=N/   the hour's rolls up to N, compacted
    <root>/backfill/archive_date=D/archive_hour=H/file=F/    an uploaded file, keyed by name hash
    <root>/uploads/                                          name and latest load ID of each upload
    <root>/arrivals/archive_date=D/roll=N/                   ingest times of a roll's lines

Each leaf partition is staged and then moved into place as a whole, so readers see only complete
files and writes are idempotent. Reading a day lists and opens only that day's partitions.
"""

import time
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    expr,
    format_string,
    lit,
    octet_length,
    xxhash64,
)

from tillstream.dates import checked_day
from tillstream.functions.clock import utc_day, utc_hour
from tillstream.operators.ordered import with_row_number
from tillstream.operators.skew import explode_range
from tillstream.scratch import materialize, materialize_with_metrics
from tillstream.sources.files import (
    escape_lines,
    exists,
    list_files,
    matching,
    create_empty_df,
    read_parquet,
    overwrite_partitions,
    unescape_lines,
)
from tillstream.sources.keyed_table import KeyedTable

DEFAULT_FILE_BYTES = 128 * 1024 * 1024

_HOUR_PARTITION_COLUMNS = ["archive_date", "archive_hour"]
_UPLOADED_FILE_KEYS = [*_HOUR_PARTITION_COLUMNS, "file_name"]
_HOUR_SCHEMA = "archive_date STRING, archive_hour STRING"
# Name and type of each tier's leaf partition column.
_LEAF_PARTITION_BY_TIER = {
    "live": ("roll", "BIGINT"),
    "compacted": ("roll", "BIGINT"),
    "backfill": ("file", "STRING"),
}
# Schema per Spark source format: `text` yields one row per line, `binaryFile` one row per file.
_SOURCE_COLUMNS = {
    "text": "line STRING",
    "binaryFile": "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY",
}
# Hash the file name so that even an empty or very long one yields a valid partition folder name.
_FILE_PARTITION_EXPR = "sha2(file_name, 224)"
_RETAINED_LINE_SCHEMA = f"tier STRING, {_HOUR_SCHEMA}, part STRING, line STRING"


@dataclass(frozen=True)
class RawArchive:
    """Reads, writes and maintains the raw archive under `root`."""

    spark: SparkSession
    root: str

    def write_rolls(self, lines: DataFrame) -> None:
        """Write (`ingest_time`, `roll`, `line`) rows, overwriting any roll that already exists.

        Roll IDs must increase from one write to the next, e.g. epoch milliseconds.
        """
        rolls = _with_partition_columns(lines)
        self._record(_select_ingest_times(rolls))
        self._replace("live", rolls.select(*_HOUR_PARTITION_COLUMNS, "roll", "line"))

    def store(self, lines: DataFrame, roll: Column | None = None) -> None:
        """Write a backlog of (`ingest_time`, `line`) rows, by default as a single new roll."""
        roll = lit(time.time_ns() // 1_000_000) if roll is None else roll
        rolls = _with_partition_columns(lines).withColumn("roll", roll)
        self._record(
            _select_ingest_times(rolls).hint("rebalance", "archive_date", "roll")
        )
        partition_columns = [*_HOUR_PARTITION_COLUMNS, "roll"]
        self._replace(
            "live",
            rolls.select(*partition_columns, "line").hint(
                "rebalance", *partition_columns
            ),
        )

    def backfill(self, uploads: DataFrame) -> None:
        """Write historical files to their assigned date and hour partitions.

        `uploads` has `load_id`, `archive_date`, `archive_hour`, `file_name` and `line`. Each file
        keeps only the lines of its highest `load_id` across this and all previous calls. A null
        `line` writes no data, so an empty file is represented by one such row.
        """
        lines = uploads.selectExpr(
            "string(archive_date) AS archive_date",
            "format_string('%02d', int(archive_hour)) AS archive_hour",
            "file_name",
            "load_id",
            "line",
        )
        stored_loads = self._loads.read().withColumnRenamed("load_id", "stored_load_id")
        latest_loads = materialize(
            lines.groupBy(*_UPLOADED_FILE_KEYS)
            .agg(F.max("load_id").alias("load_id"))
            .join(stored_loads, _UPLOADED_FILE_KEYS, "left")
            .filter("stored_load_id IS NULL OR load_id >= stored_load_id")
        )
        self._loads.upsert(latest_loads)
        latest_lines = lines.join(
            latest_loads, [*_UPLOADED_FILE_KEYS, "load_id"], "left_semi"
        ).selectExpr(
            *_HOUR_PARTITION_COLUMNS, f"{_FILE_PARTITION_EXPR} AS file", "line"
        )
        self._replace(
            "backfill", latest_lines.hint("rebalance", *_HOUR_PARTITION_COLUMNS, "file")
        )

    def days(self) -> list[str]:
        """Return the sorted dates that have a partition in any tier."""
        folders = matching(
            self.spark, f"{self.root}/{{live,compacted,backfill}}/archive_date=*"
        )
        return sorted({folder.rpartition("=")[2] for folder in folders})

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read the archived lines for the given days, or for all days by default.

        Columns: `origin` ('live' or 'backfill'), `archive_date`, `archive_hour`, `file_name`
        (uploads only) and `line`.
        """
        live_lines = self._live(days, "text").selectExpr(
            "'live' AS origin",
            *_HOUR_PARTITION_COLUMNS,
            "string(NULL) AS file_name",
            "line",
        )
        if not (folders := self._day_folders("backfill", days)):
            return live_lines
        # The join key is unique, so Spark eliminates this join when `file_name` is not selected.
        file_names = self._loads.read().groupBy(expr(f"{_FILE_PARTITION_EXPR} AS file"))
        file_names = file_names.agg(F.max("file_name").alias("file_name"))
        backfill_lines = self._scan("backfill", folders, "text").join(
            file_names, "file", "left"
        )
        return live_lines.union(
            backfill_lines.selectExpr(
                "'backfill'", *_HOUR_PARTITION_COLUMNS, "file_name", "line"
            )
        )

    def arrivals(self, days: Sequence[str] | None = None) -> DataFrame:
        """Return `archive_date`, `line`, `ingest_time` and `copy`, which numbers duplicates per hour.

        Backfilled lines have no recorded ingest time and default to the start of their hour.
        """
        # Join ingest times to lines by content hash so that they still match after compaction.
        recorded_times = read_parquet(
            self.spark,
            "ingest_time TIMESTAMP, digest BIGINT",
            self._day_folders("arrivals", days),
        )
        ingest_times = with_row_number(
            _with_partition_columns(recorded_times),
            [*_HOUR_PARTITION_COLUMNS, "digest"],
            ["ingest_time"],
            "copy",
        )
        lines = explode_range(
            self.read(days).groupBy(*_HOUR_PARTITION_COLUMNS, "line").count(),
            "count",
            "copy",
        )
        hour_start = "timestamp(archive_date || 'T' || archive_hour || ':00:00Z')"
        return (
            lines.withColumn("digest", xxhash64("line"))
            .join(ingest_times, [*_HOUR_PARTITION_COLUMNS, "digest", "copy"], "left")
            .withColumn("ingest_time", expr(f"coalesce(ingest_time, {hour_start})"))
            .select("archive_date", "line", "ingest_time", "copy")
        )

    def versions(self) -> DataFrame:
        """Return a `version` per `archive_date` that changes on any write; opens no files."""
        backfill_files = self._scan(
            "backfill", self._day_folders("backfill", None), "binaryFile"
        )
        files = self._live(None, "binaryFile").unionByName(
            backfill_files, allowMissingColumns=True
        )
        # Every write produces new file names, so hashing the paths is enough to detect changes.
        return files.groupBy("archive_date").agg(
            expr("bit_xor(xxhash64(path)) AS version")
        )

    def live_contents(self, days: Sequence[str] | None = None) -> DataFrame:
        """Return hourly stats for live data: `files`, `lines`, `distinct_lines`, `line_bytes`."""
        line_stats = (
            self._live(days, "text")
            .groupBy(*_HOUR_PARTITION_COLUMNS)
            .agg(
                count("*").alias("lines"),
                count_distinct("line").alias("distinct_lines"),
                F.sum(octet_length("line")).alias("line_bytes"),
            )
        )
        return (
            self._files_per_hour(days)
            .select(*_HOUR_PARTITION_COLUMNS, "files")
            .join(line_stats, _HOUR_PARTITION_COLUMNS)
        )

    def compact(
        self, days: Sequence[str] | None = None, file_bytes: int = DEFAULT_FILE_BYTES
    ) -> DataFrame:
        """Compact each hour's live files to about `file_bytes` each, if that reduces the file count.

        Readers switch to an hour's compacted files atomically, so an interrupted run neither loses
        nor duplicates data. Returns each hour's `files` and `bytes` before compaction.
        """
        hourly_stats, metrics = materialize_with_metrics(
            self._files_per_hour(days).withColumn(
                "parts", ceil(col("bytes") / file_bytes)
            ),
            expr("max(if(parts < files, parts, NULL)) AS parts"),
        )
        if metrics["parts"]:
            # Assign an hour's parts to consecutive tasks so that each is written as its own file.
            num_partitions = max(
                metrics["parts"], self.spark.sparkContext.defaultParallelism
            )
            part_expr = "pmod(xxhash64(file_path, line), parts)"
            partition_id = expr(
                f"int(pmod(hash(archive_date, archive_hour) + {part_expr}, {num_partitions}))"
            )
            compacted = (
                self._live(days, "text")
                .join(hourly_stats.filter("parts < files"), _HOUR_PARTITION_COLUMNS)
                # Skip any rolls that ingest has added since the files were counted.
                .filter("roll <= last_roll")
                .select(
                    *_HOUR_PARTITION_COLUMNS,
                    col("last_roll").alias("roll"),
                    "line",
                    partition_id.alias("task"),
                )
                .repartitionById(num_partitions, col("task"))
            )
            self._replace("compacted", compacted.drop("task"))
        return hourly_stats.select(*_HOUR_PARTITION_COLUMNS, "files", "bytes")

    def superseded_folders(self, day: str) -> list[str]:
        """List the day's folders superseded by compaction, for a retention policy to expire."""
        last_roll_by_hour = self._compacted_through([day])
        superseded = []
        for hour, last_roll in last_roll_by_hour.items():
            superseded += [
                f for f in self._rolls("live", hour) if _parse_roll_id(f) <= last_roll
            ]
            superseded += [
                f
                for f in self._rolls("compacted", hour)
                if _parse_roll_id(f) < last_roll
            ]
        return superseded

    def erase(self, select_to_delete: Callable[[DataFrame], DataFrame]) -> int:
        """Delete lines from all files, even superseded ones; return how many were reader-visible.

        `select_to_delete` filters its input to the rows whose `line` must be deleted. Only affected
        partitions are rewritten. Their retained lines are staged first, so a rerun can recover from
        an interruption. After a failure, rerun before anything else writes to those hours.
        """
        self._finish_erasure()
        partition_columns = ["tier", *_HOUR_PARTITION_COLUMNS, "part"]
        lines_by_tier = {
            tier: self._scan(tier, self._day_folders(tier, None), "text").selectExpr(
                f"'{tier}' AS tier",
                *_HOUR_PARTITION_COLUMNS,
                f"string({leaf_column}) AS part",
                "line",
            )
            for tier, (leaf_column, _) in _LEAF_PARTITION_BY_TIER.items()
        }
        lines_to_delete, metrics = materialize_with_metrics(
            self._with_visibility(
                select_to_delete(
                    reduce(DataFrame.union, lines_by_tier.values())
                ).distinct()
            ),
            collect_set("archive_date").alias("days"),
            collect_set("tier").alias("tiers"),
        )
        days = metrics["days"]
        tiers = sorted(metrics["tiers"])
        if not days:
            return 0
        # Materialize so that Spark knows the size and can join without shuffling the lines.
        affected_partitions = materialize(
            lines_to_delete.select(partition_columns).distinct()
        )
        # After the left join, `visible` is null for the retained lines.
        flagged_dfs = (
            lines_by_tier[tier]
            .filter(col("archive_date").isin(days))
            .join(affected_partitions, partition_columns, "left_semi")
            .join(lines_to_delete, [*partition_columns, "line"], "left")
            for tier in tiers
        )
        observation = Observation()
        deleted_count = count_if("visible").alias("lines")
        observed_lines = reduce(DataFrame.union, flagged_dfs).observe(
            observation, deleted_count
        )
        self._save_survivors(observed_lines.filter("visible IS NULL").drop("visible"))
        # Stage a null-line row for each emptied partition. If interrupted here, a rerun finds it again.
        emptied_partitions = affected_partitions.join(
            self._survivors().select(partition_columns).distinct(),
            partition_columns,
            "left_anti",
        )
        self._save_survivors(emptied_partitions, "append")
        self._finish_erasure(tiers)
        return observation.get["lines"]

    @property
    def _loads(self) -> KeyedTable:
        schema = f"{_HOUR_SCHEMA}, file_name STRING, load_id BIGINT"
        return KeyedTable(
            self.spark, f"{self.root}/uploads", schema, _UPLOADED_FILE_KEYS
        )

    def _record(self, ingest_times: DataFrame) -> None:
        overwrite_partitions(
            ingest_times, f"{self.root}/arrivals", "parquet", ["archive_date", "roll"]
        )

    def _with_visibility(self, lines: DataFrame) -> DataFrame:
        """Add a `visible` column, true if the line's partition is not superseded by a compaction."""
        last_roll_by_hour = self._compacted_through(None)
        schema = pa.schema({"hour": pa.string(), "last_roll": pa.int64()})
        compactions = pa.table(
            [list(last_roll_by_hour), list(last_roll_by_hour.values())], schema=schema
        )
        hour = format_string(
            "archive_date=%s/archive_hour=%s", *_HOUR_PARTITION_COLUMNS
        )
        visible_expr = """CASE tier
            WHEN 'live' THEN last_roll IS NULL OR bigint(part) > last_roll
            WHEN 'compacted' THEN bigint(part) <=> last_roll
            ELSE true END AS visible"""
        return (
            lines.withColumn("hour", hour)
            .join(self.spark.createDataFrame(compactions), "hour", "left")
            .selectExpr("tier", *_HOUR_PARTITION_COLUMNS, "part", "line", visible_expr)
        )

    def _survivors(self) -> DataFrame:
        return read_parquet(
            self.spark, _RETAINED_LINE_SCHEMA, [f"{self.root}/survivors"]
        )

    def _save_survivors(self, lines: DataFrame, mode: str = "overwrite") -> None:
        success_marker_options = {
            "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"
        }
        lines.write.mode(mode).options(**success_marker_options).parquet(
            f"{self.root}/survivors"
        )

    def _finish_erasure(self, tiers: Sequence[str] = ()) -> None:
        """Overwrite partitions with their staged retained lines, inferring `tiers` if not given."""
        if not exists(self.spark, f"{self.root}/survivors/_SUCCESS"):
            return
        retained_lines = self._survivors()
        for tier in tiers or [
            row.tier for row in retained_lines.select("tier").distinct().collect()
        ]:
            lines = retained_lines.filter(col("tier") == tier).hint(
                "rebalance", *_HOUR_PARTITION_COLUMNS, "part"
            )
            leaf_column, _ = _LEAF_PARTITION_BY_TIER[tier]
            self._replace(
                tier,
                lines.selectExpr(
                    *_HOUR_PARTITION_COLUMNS, f"part AS {leaf_column}", "line"
                ),
            )
        self._save_survivors(create_empty_df(self.spark, _RETAINED_LINE_SCHEMA))

    def _files_per_hour(self, days: Sequence[str] | None) -> DataFrame:
        """Return each hour's live `files`, `bytes` and `last_roll`, using only file listings."""
        return (
            self._live(days, "binaryFile")
            .groupBy(*_HOUR_PARTITION_COLUMNS)
            .agg(
                count("*").alias("files"),
                F.sum("length").alias("bytes"),
                F.max("roll").alias("last_roll"),
            )
        )

    def _live(self, days: Sequence[str] | None, source_format: str) -> DataFrame:
        """Read each hour's latest compaction plus any rolls written after it."""
        last_roll_by_hour = self._compacted_through(days)
        compacted_folders = [
            f"{self.root}/compacted/{hour}/roll={last_roll}"
            for hour, last_roll in last_roll_by_hour.items()
        ]
        live_folders = []
        for day_folder in self._day_folders("live", days):
            if not any(
                hour.startswith(day_folder.rpartition("/")[2])
                for hour in last_roll_by_hour
            ):
                live_folders.append(day_folder)
                continue
            for hour_folder in matching(self.spark, f"{day_folder}/archive_hour=*"):
                if (hour := _parse_hour_partition(hour_folder)) in last_roll_by_hour:
                    roll_folders = self._rolls("live", hour)
                    live_folders += [
                        f
                        for f in roll_folders
                        if _parse_roll_id(f) > last_roll_by_hour[hour]
                    ]
                else:
                    live_folders.append(hour_folder)
        return self._scan("live", live_folders, source_format).union(
            self._scan("compacted", compacted_folders, source_format)
        )

    def _compacted_through(self, days: Sequence[str] | None) -> dict[str, int]:
        """Map each hour's tier-relative partition path to its last compacted roll ID."""
        roll_ids_by_hour = defaultdict(list)
        for day_folder in self._day_folders("compacted", days):
            for roll_folder in matching(
                self.spark, f"{day_folder}/archive_hour=*/roll=*"
            ):
                roll_ids_by_hour[
                    _parse_hour_partition(roll_folder.rpartition("/")[0])
                ].append(_parse_roll_id(roll_folder))
        return {hour: max(roll_ids) for hour, roll_ids in roll_ids_by_hour.items()}

    def _rolls(self, tier: str, hour: str) -> list[str]:
        return matching(self.spark, f"{self.root}/{tier}/{hour}/roll=*")

    def _day_folders(self, tier: str, days: Sequence[str] | None) -> list[str]:
        date_glob = (
            "*" if days is None else "{" + ",".join(map(checked_day, days)) + "}"
        )
        return matching(self.spark, f"{self.root}/{tier}/archive_date={date_glob}")

    def _scan(self, tier: str, folders: list[str], source_format: str) -> DataFrame:
        """Read lines or files from a tier's folders, with partition columns and `file_path`."""
        leaf_column_ddl = " ".join(_LEAF_PARTITION_BY_TIER[tier])
        schema = f"{_SOURCE_COLUMNS[source_format]}, {_HOUR_SCHEMA}, {leaf_column_ddl}"
        if not folders:
            return create_empty_df(self.spark, f"{schema}, file_path STRING")
        reader = self.spark.read.schema(schema).option(
            "basePath", f"{self.root}/{tier}"
        )
        df = reader.load(folders, source_format).select("*", "_metadata.file_path")
        return unescape_lines(df) if source_format == "text" else df

    def _replace(self, tier: str, lines: DataFrame) -> None:
        leaf_column, _ = _LEAF_PARTITION_BY_TIER[tier]
        overwrite_partitions(
            escape_lines(lines),
            f"{self.root}/{tier}",
            "text",
            [*_HOUR_PARTITION_COLUMNS, leaf_column],
        )


@dataclass(frozen=True)
class ExternalHourlyArchive:
    """Read-only view of an external collector's archive, stored as `<root>/YYYY/MM/DD/HH/*.jsonl`.

    In-progress files have a different suffix and are skipped.
    """

    spark: SparkSession
    root: str
    file_pattern: str = "*.jsonl"

    def days(self) -> list[str]:
        """Return the dates that have a folder in the archive."""
        two_digits = "[0-9][0-9]"
        folders = matching(
            self.spark,
            f"{self.root}/{two_digits}{two_digits}/{two_digits}/{two_digits}",
        )
        return ["-".join(folder.split("/")[-3:]) for folder in folders]

    def read(self, days: Sequence[str] | None = None) -> DataFrame:
        """Read `archive_date`, `archive_hour` and `line` for the given days, or all by default."""
        hour_folders = [
            folder
            for day in (self.days() if days is None else sorted(set(days)))
            for folder in matching(
                self.spark,
                f"{self.root}/{checked_day(day).replace('-', '/')}/[0-2][0-9]",
            )
        ]
        lines = self.spark.read.schema("line STRING").text(
            hour_folders, pathGlobFilter=self.file_pattern
        )
        return lines.selectExpr(
            "split(_metadata.file_path, '/') AS path", "line"
        ).selectExpr(
            "array_join(slice(path, -5, 3), '-') AS archive_date",
            "element_at(path, -2) AS archive_hour",
            "line",
        )


def read_uploads(
    spark: SparkSession, paths: Sequence[str], day: str, hour: int, load_id: int
) -> DataFrame:
    """Read text files as one load for `RawArchive.backfill`, assigned to the given day and hour."""
    lines = spark.read.schema("line STRING").text(list(paths), recursiveFileLookup=True)
    empty_files = (
        list_files(spark, paths).filter("length = 0").selectExpr("file_name", "NULL")
    )
    # Spark returns URI-encoded file names. Escape "+" so that it is not decoded as a space.
    file_name_expr = "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name"
    return (
        lines.selectExpr(file_name_expr, "line")
        .union(empty_files)
        .select(
            lit(load_id).cast("long").alias("load_id"),
            lit(checked_day(day)).alias("archive_date"),
            lit(hour).alias("archive_hour"),
            "file_name",
            "line",
        )
    )


def _with_partition_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "archive_date": utc_day("ingest_time"),
            "archive_hour": utc_hour("ingest_time"),
        }
    )


def _select_ingest_times(rolls: DataFrame) -> DataFrame:
    return rolls.selectExpr(
        "archive_date", "roll", "ingest_time", "xxhash64(line) AS digest"
    )


def _parse_hour_partition(hour_folder: str) -> str:
    return "/".join(hour_folder.split("/")[-2:])


def _parse_roll_id(roll_folder: str) -> int:
    return int(roll_folder.rpartition("=")[2])
