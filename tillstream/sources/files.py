"""File system utilities that the DataFrame API lacks, for any Hadoop-compatible file system."""

import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from contextlib import closing

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, substring_index

# Spark's text reader drops a byte order mark at the start of a file, so lines that start with a BOM
# or with this escape character (a Unicode noncharacter) are prefixed with the escape on write. A
# lone escape is a placeholder skipped on read, which lets a write replace a folder with no rows.
_ESCAPE = "\ufffe"
_BYTE_ORDER_MARK = "\ufeff"


def resolve(spark: SparkSession, location: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and fully qualified `Path` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    filesystem = path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(path)


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as an absolute path, including its scheme."""
    return resolve(spark, location)[1].toString()


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    filesystem, path = resolve(spark, pattern)
    return sorted(
        status.getPath().toString() for status in filesystem.globStatus(path) or []
    )


def escape_glob(location: str) -> str:
    """Escape glob metacharacters so that the location is matched literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", location)


def list_files(spark: SparkSession, patterns: Sequence[str]) -> DataFrame:
    """Recursively list matching files with their `path`, `file_name`, `modified_at` and `length`.

    Unlike Spark's readers, this includes empty files. Like them, it skips hidden files and folders.
    """

    def find_empty_files(
        filesystem: JavaObject, statuses: Sequence[JavaObject]
    ) -> Iterator[dict]:
        for status in statuses:
            is_folder = status.isDirectory()
            if (is_folder or not status.getLen()) and status.getPath().getName()[
                0
            ] not in "._":
                if is_folder:
                    yield from find_empty_files(
                        filesystem, filesystem.listStatus(status.getPath())
                    )
                else:
                    path = status.getPath().toString()
                    mtime_ms = status.getModificationTime()
                    yield {"path": path, "modified_at": 1000 * mtime_ms, "length": 0}

    empty_files = []
    for filesystem, path in (resolve(spark, pattern) for pattern in patterns):
        empty_files += find_empty_files(filesystem, filesystem.globStatus(path) or [])
    schema = {
        "path": pa.string(),
        "modified_at": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
    }
    non_empty_df = spark.read.load(
        list(patterns), "binaryFile", recursiveFileLookup=True
    )
    return (
        non_empty_df.selectExpr("path", "modificationTime AS modified_at", "length")
        .union(
            spark.createDataFrame(pa.Table.from_pylist(empty_files, pa.schema(schema)))
        )
        # Deduplicate: a file that became non-empty between the two listings appears in both.
        .groupBy("path", substring_index("path", "/", -1).alias("file_name"))
        .agg(F.max("modified_at").alias("modified_at"), F.max("length").alias("length"))
    )


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or folder exists at the location."""
    filesystem, path = resolve(spark, location)
    return filesystem.exists(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a folder and its parents if they do not exist."""
    filesystem, path = resolve(spark, location)
    filesystem.mkdirs(path)


def touch(spark: SparkSession, location: str) -> None:
    """Write an empty marker file."""
    filesystem, path = resolve(spark, location)
    filesystem.create(path).close()


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of all files under a folder."""
    filesystem, path = resolve(spark, location)
    return filesystem.getContentSummary(path).getLength()


def find_last_numbered_file(spark: SparkSession, folder: str) -> int:
    """Return the highest number among files named 1, 2, 3, ... in a folder, or 0 if none exist.

    Uses binary search to avoid listing the folder.
    """
    filesystem, path = resolve(spark, folder)

    def file_exists(number: int) -> bool:
        return filesystem.exists(path.suffix(f"/{number}"))

    upper = 1
    while file_exists(upper):
        upper *= 2
    return (
        bisect_left(
            range(upper), True, upper // 2 + 1, key=lambda n: not file_exists(n)
        )
        - 1
    )


def write_file_atomically(spark: SparkSession, location: str, content: bytes) -> None:
    """Create a file atomically by writing to a temporary path and renaming it."""
    filesystem, path = resolve(spark, location)
    temp_path = path.suffix(".unfinished")
    with closing(filesystem.create(temp_path)) as stream:
        stream.write(content)
    if not filesystem.rename(temp_path, path):
        raise OSError(f"could not create {location}")


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 text file using `write_file_atomically`."""
    write_file_atomically(spark, location, text.encode())


def read_text_file(spark: SparkSession, location: str) -> str:
    """Return the contents of a small UTF-8 text file."""
    filesystem, path = resolve(spark, location)
    with closing(filesystem.open(path)) as stream:
        return stream.readAllBytes().decode()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame with the given schema that the optimizer knows to be empty."""
    return spark.sql(f"SELECT inline(CAST(NULL AS ARRAY<STRUCT<{schema}>>))").limit(0)


def read_parquet(
    spark: SparkSession, schema: str, locations: Sequence[str]
) -> DataFrame:
    """Recursively read Parquet files, returning an empty DataFrame if `locations` is empty."""
    if not locations:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*locations, recursiveFileLookup=True)


def read_folder(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Recursively read a Parquet folder, returning an empty DataFrame if it does not exist yet."""
    return read_parquet(spark, schema, [folder] if exists(spark, folder) else [])


def escape_lines(lines_df: DataFrame) -> DataFrame:
    """Escape the `line` column for storage in text files. Null lines are dropped when read back."""
    needs_escape = (
        f"startswith(line, '{_BYTE_ORDER_MARK}') OR startswith(line, '{_ESCAPE}')"
    )
    escaped_expr = (
        f"coalesce(if({needs_escape}, '{_ESCAPE}' || line, line), '{_ESCAPE}')"
    )
    return lines_df.withColumn("line", expr(escaped_expr))


def unescape_lines(lines_df: DataFrame) -> DataFrame:
    """Reverse `escape_lines`, dropping placeholder rows."""
    unescaped_col = expr(f"if(startswith(line, '{_ESCAPE}'), substr(line, 2), line)")
    return lines_df.filter(col("line") != _ESCAPE).withColumn("line", unescaped_col)


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of text files written by this library into a `line` column."""
    return unescape_lines(spark.read.schema("line STRING").text(folder))


def write_lines(lines_df: DataFrame, folder: str) -> None:
    """Append the `line` column to a folder as UTF-8 text files."""
    escape_lines(lines_df.select("line")).write.mode("append").text(folder)


def overwrite_partitions(
    df: DataFrame, folder: str, file_format: str, partition_by: Sequence[str]
) -> None:
    """Overwrite only the partitions present in `df`, staging them before moving each into place."""
    writer = df.write.format(file_format).partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(folder)
