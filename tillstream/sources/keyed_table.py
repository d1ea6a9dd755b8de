"""A merge-on-read table that supports upserts by key on plain Parquet."""

import json
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, pmod, row_number, xxhash64
from pyspark.sql.types import StructType

from tillstream.sources.files import (
    exists,
    find_last_numbered_file,
    matching,
    read_text_file,
    read_parquet,
    size_in_bytes,
    touch,
    write_text_file,
)

_LABEL_PATTERN = re.compile(r"[A-Za-z0-9_.-]*")
_MAX_BUCKETS = 4096


class _DeltaPart(NamedTuple):
    """A subfolder holding changes up to `version`. The number of `buckets` is a power of two."""

    name: str
    version: int
    buckets: int
    size: int


class _Commit(NamedTuple):
    """A table version and its delta parts, oldest first."""

    version: int = 0
    label: str = ""
    note: str = ""
    parts: Sequence[_DeltaPart] = ()


@dataclass(frozen=True)
class KeyedTable:
    """A Parquet table with one current row per key, for a single writer and concurrent readers.

    Each upsert writes its rows to a new delta subfolder, then writes a small numbered commit file
    that lists the active subfolders. Readers merge those by taking the latest row for each key.
    Upserts are therefore atomic, and neither reads nor writes need to list the table's history.

    To limit read amplification, every `fold_every`-th version compacts the versions since the last
    compaction, every `fold_every`-th compaction merges the preceding compactions, and so on.
    Compacted data is hashed by key into buckets of about `bucket_bytes`, so that lookups read only
    the buckets they need.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    fold_every: int = 16
    bucket_bytes: int = 16 << 20

    def read(
        self, prefilter: Callable[[DataFrame], DataFrame] | None = None
    ) -> DataFrame:
        """Return the current rows, or an empty DataFrame if nothing has been written.

        `prefilter` is applied before versions are deduplicated, which avoids shuffling unneeded
        rows. It must keep either all versions of a key or none.
        """
        parts = self._latest().parts
        rows = self._load([self._folder(part) for part in parts])
        return self._current(prefilter(rows) if prefilter else rows, parts)

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current rows whose key appears in `keys`."""
        parts = self._latest().parts
        keys = keys.to(StructType([self._struct[name] for name in self.keys]))
        max_buckets = max((part.buckets for part in parts), default=1)
        bucket_ids = (
            keys.select(self._bucket(max_buckets)).distinct().collect()
            if max_buckets > 1
            else []
        )
        folders = []
        for part in parts:
            if part.buckets == 1:
                folders.append(self._folder(part))
                continue
            bucket_names = {
                f"_bucket={bucket % part.buckets}" for (bucket,) in bucket_ids
            }
            bucket_paths = matching(self.spark, f"{self._folder(part)}/_bucket=*")
            folders += [
                path for path in bucket_paths if path.rpartition("/")[2] in bucket_names
            ]
        return self._current(
            self._load(folders).join(keys, list(self.keys), "left_semi"), parts
        )

    def upsert(
        self,
        rows: DataFrame,
        *,
        withdrawing: DataFrame | None = None,
        label: str = "",
        note: str = "",
    ) -> DataFrame:
        """Insert `rows`, which must be unique by key, replacing existing rows with the same keys.

        Keys in `withdrawing` are deleted in the same commit, unless they also appear in `rows`.
        The commit records `label` as an idempotency key for `has_applied`, and `note` as metadata
        for `latest_note`. Returns `rows` as stored.
        """
        label_marker = self._label_marker(label)
        latest = self._latest()
        version = latest.version + 1
        retained_parts = [
            part
            for part in latest.parts
            if part.version <= version - self._span(version)
        ]
        parts_to_compact = latest.parts[len(retained_parts) :]
        version_expr = f"{version}L AS _version"
        delta_df = rows.to(self._struct).selectExpr(
            "*", "false AS _withdrawn", version_expr
        )
        merge_dfs = []
        if withdrawing is not None and latest.parts:
            merge_dfs.append(
                withdrawing.selectExpr(*self.keys, "true AS _withdrawn", version_expr)
            )
        if parts_to_compact:
            merge_dfs.append(
                self._load([self._folder(part) for part in parts_to_compact])
            )
        for merge_df in merge_dfs:
            delta_df = delta_df.unionByName(merge_df, allowMissingColumns=True)
        if merge_dfs:
            delta_df = self._newest_per_key(delta_df)
        if not retained_parts:
            # Drop tombstones: this version holds the whole table, so no older rows need masking.
            delta_df = delta_df.filter("NOT _withdrawn")
        part = self._store(
            delta_df, version, sum(part.size for part in parts_to_compact)
        )
        # The latest label is read from its commit, so write its marker only when superseding it.
        if (
            latest.label
            and (previous_marker := self._label_marker(latest.label)) != label_marker
        ):
            touch(self.spark, previous_marker)
        commit = _Commit(version, label, note, [*retained_parts, part])
        write_text_file(self.spark, f"{self._commits}/{version}", json.dumps(commit))
        stored_df = self._load([self._folder(part)]).filter(
            f"_version = {version} AND NOT _withdrawn"
        )
        return stored_df.selectExpr(*self._struct.names)

    def has_applied(self, label: str) -> bool:
        """Return whether an upsert with this label has been committed."""
        return self._latest().label == label or exists(
            self.spark, self._label_marker(label)
        )

    def latest_note(self) -> str:
        """Return the `note` of the latest commit, or an empty string if there is none."""
        return self._latest().note

    def superseded_folders(self) -> list[str]:
        """List folders left by compaction or failed writes, which a retention policy may delete."""
        latest = self._latest()
        active_names = {part.name for part in latest.parts}
        return [
            folder
            for folder in matching(self.spark, f"{self.path}/v[0-9]*-*")
            if (name := folder.rpartition("/")[2]) not in active_names
            if name < f"v{latest.version + 1:010d}"
        ]

    @cached_property
    def _struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def _commits(self) -> str:
        return f"{self.path}/_commits"

    def _folder(self, part: _DeltaPart) -> str:
        return f"{self.path}/{part.name}"

    def _label_marker(self, label: str) -> str:
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"a label holds only letters, digits and _.-, got {label!r}"
            )
        return f"{self.path}/_labels/label-{label}"

    def _latest(self) -> _Commit:
        version = find_last_numbered_file(self.spark, self._commits)
        if not version:
            return _Commit()
        *fields, parts = json.loads(
            read_text_file(self.spark, f"{self._commits}/{version}")
        )
        return _Commit(*fields, [_DeltaPart(*part) for part in parts])

    def _span(self, version: int) -> int:
        """Return the number of versions, up to and including `version`, that its part covers."""
        span = 1
        while version % (span * self.fold_every) == 0:
            span *= self.fold_every
        return span

    def _bucket(self, num_buckets: int) -> Column:
        return pmod(xxhash64(*self.keys), num_buckets)

    def _store(self, rows: DataFrame, version: int, expected_bytes: int) -> _DeltaPart:
        name = f"v{version:010d}-{uuid.uuid4().hex[:8]}"
        num_buckets = min(
            1 << (expected_bytes // self.bucket_bytes).bit_length(), _MAX_BUCKETS
        )
        writer = rows.write
        if num_buckets > 1:
            bucketed_df = rows.withColumn(
                "_bucket", self._bucket(num_buckets)
            ).repartition("_bucket")
            writer = bucketed_df.write.partitionBy("_bucket")
        writer.parquet(f"{self.path}/{name}")
        return _DeltaPart(
            name, version, num_buckets, size_in_bytes(self.spark, f"{self.path}/{name}")
        )

    def _load(self, folders: Sequence[str]) -> DataFrame:
        stored_schema = f"{self.schema}, _withdrawn BOOLEAN, _version BIGINT"
        return read_parquet(self.spark, stored_schema, folders)

    def _current(self, rows: DataFrame, parts: Sequence[_DeltaPart]) -> DataFrame:
        latest_df = self._newest_per_key(rows) if len(parts) > 1 else rows
        return latest_df.filter("NOT _withdrawn").selectExpr(*self._struct.names)

    def _newest_per_key(self, rows: DataFrame) -> DataFrame:
        version_window = Window.partitionBy(*self.keys).orderBy(
            desc("_version"), "_withdrawn"
        )
        ranked_df = rows.withColumn("_age", row_number().over(version_window))
        return ranked_df.filter("_age = 1").drop("_age")
