"""Write text cells to a key-value store through a caller-supplied writer."""

import logging
import sys
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tillstream.sources.files import make_folder, qualify_path, read_folder

# put(row_key, column_name, value) upserts one cell and raises on failure.
Put = Callable[[str, str, bytes], None]
# Called once per task. All puts must be durable once the context exits.
CellWriter = Callable[[], AbstractContextManager[Put]]

# Backoff in seconds before the second and third attempts to write a cell.
RETRY_DELAYS = (1.0, 2.0)

_WRITE_SCHEMA = "row_key STRING, column_name STRING, value BINARY, micros BIGINT"
_CELLS_PER_FILE = 200_000

log = logging.getLogger(__name__)

# These functions run on executors. Pickle them by value so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def send_cells(
    cells: DataFrame,
    writer: CellWriter,
    put_log_path: str,
    retry_delays: Sequence[float] = RETRY_DELAYS,
) -> None:
    """Write each (`row_key`, `column_name`, `value`) cell as UTF-8, in parallel across tasks.

    Successful writes are appended to the Parquet folder `put_log_path`, which is an `alert_puts`
    table. The latest logged write for each cell matches the store's current value, so alerts can
    be analysed without scanning the store itself.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with writer() as put:
            for batch in batches:
                for cell in zip(*batch.to_pydict().values()):
                    put_with_retries(put, cell, retry_delays)
                yield batch.append_column(
                    "micros", pa.repeat(time.time_ns() // 1_000, len(batch))
                )

    encoded_cells = cells.selectExpr("row_key", "column_name", "binary(value) AS value")
    written_cells = encoded_cells.mapInArrow(write_partition, _WRITE_SCHEMA)
    written_cells.selectExpr(
        "xxhash64(row_key, column_name, micros) AS put_id",
        "timestamp_micros(micros) AS written_at",
        "row_key",
        "column_name",
        "string(value) AS cell_value",
    ).write.mode("append").parquet(put_log_path)


def put_with_retries(
    put: Put, cell: tuple[str, str, bytes], retry_delays: Sequence[float] = RETRY_DELAYS
) -> None:
    """Write a cell, retrying after each delay on failure; raise if the final attempt fails."""
    for delay in retry_delays:
        try:
            put(*cell)
            return
        except Exception as error:
            log.warning("retrying cell %s in %s s after %r", cell[:2], delay, error)
            time.sleep(delay)
    put(*cell)


@dataclass(frozen=True)
class ParquetCellStore:
    """Cell store backed by Parquet files in a shared folder, for use without a key-value server.

    Tasks write the files with PyArrow, so the folder must be on a filesystem that it supports.
    """

    spark: SparkSession
    folder: str

    @property
    def writer(self) -> CellWriter:
        """A `CellWriter` that writes to this store."""
        make_folder(self.spark, self.folder)
        return partial(_open_parquet_writer, qualify_path(self.spark, self.folder))

    def read(self) -> DataFrame:
        """Return the latest `value` for each (`row_key`, `column_name`)."""
        writes = read_folder(self.spark, self.folder, _WRITE_SCHEMA)
        latest_value = expr("string(max(struct(micros, value)).value) AS value")
        return writes.groupBy("row_key", "column_name").agg(latest_value)


@contextmanager
def _open_parquet_writer(folder: str) -> Iterator[Put]:
    filesystem, path = FileSystem.from_uri(folder.removeprefix("file:"))
    buffer = []

    def flush() -> None:
        file_name = f"{uuid.uuid4().hex}.parquet"
        columns = dict(zip(("row_key", "column_name", "value", "micros"), zip(*buffer)))
        # Write to a hidden file and then rename it, so that readers never see a partial file.
        pq.write_table(pa.table(columns), f"{path}/.{file_name}", filesystem=filesystem)
        filesystem.move(f"{path}/.{file_name}", f"{path}/{file_name}")
        buffer.clear()

    def put(row_key: str, column_name: str, value: bytes) -> None:
        if len(buffer) >= _CELLS_PER_FILE:
            flush()
        buffer.append((row_key, column_name, value, time.time_ns() // 1_000))

    yield put
    if buffer:
        flush()
