"""Allow or block URLs using host and path rules, indexed in sorted digest arrays.

Each rule is keyed by host + path. Tasks sort the rules by the 64-bit xxhash of the key and write
them to shard files, which executors memory-map instead of loading. Each URL is expanded into a few
candidate keys, whose digests are looked up by vectorised binary search. Matches are verified
against the stored key to rule out hash collisions.
"""

import math
import string
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    concat,
    expr,
    lit,
    min_by,
    pmod,
    posexplode,
    regexp_extract,
    regexp_replace,
    struct,
    translate,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from tillstream.llm.batches import ship_package_to_executors
from tillstream.operators.skew import salted_join
from tillstream.scratch import (
    materialize,
    materialize_with_metrics,
    create_scratch_folder,
)
from tillstream.sources.files import write_file_atomically

ALLOW, BLOCK = "allow", "block"

# Must match the seed of Spark's `xxhash64`, so that Python and the JVM compute the same digests.
_DIGEST_SEED = 42
_RULE_OVERHEAD_BYTES = 13
_MATCH_SCHEMA = "rule STRING, blocks BOOLEAN"

RuleShapes = Mapping[int, Sequence[int]]


@dataclass(frozen=True)
class RuleIndex:
    """The index built by `build_rule_index`. Valid for the lifetime of the Spark application.

    Attributes:
        rules: One row per distinct `rule` key, with its `blocks` flag.
        shapes: Maps each host length in the rules to the path lengths that occur with it.
        shard_files: The `SparkFiles` name of each shard, or `None` for an empty shard.
            The attribute itself is `None` if the files are too large to ship to every executor.
    """

    rules: DataFrame
    shapes: RuleShapes
    shard_files: Sequence[str | None] | None


class RuleShard:
    """Rules sorted by digest, read zero-copy from a memory-mapped Arrow file."""

    def __init__(self, path: str) -> None:
        self.rules = pa.ipc.open_file(pa.memory_map(path)).get_batch(0)
        self._digests = self.rules["digest"].to_numpy(zero_copy_only=True)

    @staticmethod
    def file_content(rules: pa.Table) -> bytes:
        """Serialize one or more (`digest`, `rule`, `blocks`) rows as an Arrow IPC shard file."""
        rules = (
            rules.select(["digest", "rule", "blocks"])
            .sort_by("digest")
            .combine_chunks()
        )
        sink = pa.BufferOutputStream()
        with pa.ipc.new_file(sink, rules.schema) as writer:
            writer.write_table(rules)
        return sink.getvalue().to_pybytes()

    def find(self, digests: np.ndarray, keys: pa.Array) -> np.ndarray:
        """Return each key's index in `rules`, or -1. Hash collisions are resolved by linear scan."""
        match_indices = np.full(len(digests), -1)
        positions = np.searchsorted(self._digests, digests)
        pending = np.arange(len(digests))
        while len(pending):
            pending = pending[positions[pending] < len(self._digests)]
            pending = pending[self._digests[positions[pending]] == digests[pending]]
            stored_keys = self.rules["rule"].take(positions[pending])
            is_match = pc.equal(stored_keys, keys.take(pending)).to_numpy(
                zero_copy_only=False
            )
            match_indices[pending[is_match]] = positions[pending[is_match]]
            pending = pending[~is_match]
            positions[pending] += 1
        return match_indices


def build_rule_index(
    rules_df: DataFrame,
    *,
    shard_bytes: int = 32 << 20,
    max_shipped_bytes: int = 8 << 30,
) -> RuleIndex:
    """Build an index from (`host`, `path`, `verdict`) rows, where a verdict is `allow` or `block`.

    Shard files are shipped to every executor's disk if their total size is at most
    `max_shipped_bytes`. Larger rule sets fall back to a join, which gives the same result.

    Hosts are lower-cased. A null path is treated as empty and matches every path; other paths get
    a leading slash if it is missing. Rules with no host or an unknown verdict are ignored. If a
    rule is listed with both verdicts, `block` takes precedence.
    """
    normalized_df = (
        rules_df.filter(
            col("verdict").isin(ALLOW, BLOCK) & col("host").rlike(r"\A[^/]+\z")
        )
        .groupBy(
            _ascii_lower(col("host")).alias("host"),
            regexp_replace(coalesce("path", lit("")), "^(?=[^/])", "/").alias("path"),
        )
        .agg(bool_or(col("verdict") == BLOCK).alias("blocks"))
        .withColumn("rule", concat("host", "path"))
    )
    # The number of shapes is bounded by the maximum rule length, regardless of the rule count.
    materialized_df, metrics = materialize_with_metrics(
        normalized_df,
        expr(f"coalesce(sum(octet_length(rule) + {_RULE_OVERHEAD_BYTES}), 0) AS bytes"),
        expr("collect_set(array(length(host), length(path))) AS shapes"),
    )
    shapes = {}
    for host_length, path_length in metrics["shapes"]:
        shapes.setdefault(host_length, []).append(path_length)
    materialized_df = materialized_df.select("rule", "blocks")
    shard_files = None
    if metrics["bytes"] <= max_shipped_bytes:
        shard_files = _distribute_shards(
            materialized_df, max(math.ceil(metrics["bytes"] / shard_bytes), 1)
        )
    return RuleIndex(materialized_df, shapes, shard_files)


def classify_urls(
    pages_df: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add the `host` and `path` of each row's `url`, the matching `rule`, and the `verdict`.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The
    longest rule wins, with ties broken by the longer host. If none matches, `rule` is null and the
    verdict is `default`. The host is the text between `://` and the first `/`, `?` or `#`, with
    ASCII letters lower-cased.

    A URL that is null or has no `://` gets an empty host and path. URLs may be of any length.
    Duplicate rows are preserved, empty input gives empty output, and existing output columns are
    overwritten.
    """
    url = coalesce(col("url").cast("string"), lit(""))
    parsed_df = pages_df.select(
        struct("*").alias("row"),
        _ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)).alias("host"),
        regexp_extract(url, "://[^/?#]*([^?#]*)", 1).alias("path"),
    )
    ship_package_to_executors(pages_df.sparkSession)
    if index.shard_files is None:
        matched_df = _join_rules(parsed_df, index)
    else:
        matched_df = parsed_df.withColumn(
            "found", _probe_shards(index.shard_files, index.shapes)
        )
    verdict = when(col("found.blocks"), BLOCK).when(~col("found.blocks"), ALLOW)
    passthrough_cols = pages_df.drop("host", "path", "rule", "verdict").columns
    return matched_df.select(
        *(col("row")[name].alias(name) for name in passthrough_cols),
        "host",
        "path",
        "found.rule",
        verdict.otherwise(default).alias("verdict"),
    )


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _generate_candidate_rules(
    hosts: pa.Array, paths: pa.Array, shapes: RuleShapes
) -> pa.ListArray:
    """Return the candidate rule keys for each URL, highest precedence first."""

    def get_candidates(host: str, path: str) -> list[str]:
        candidates = [
            host[-host_length:] + path[:path_length]
            for host_length in host_lengths
            if host_length == len(host) or host[-host_length - 1 : -host_length] == "."
            for path_length in shapes[host_length]
            if path_length <= len(path)
        ]
        return sorted(candidates, key=len, reverse=True)

    host_lengths = sorted(shapes, reverse=True)
    return pa.array(
        map(get_candidates, hosts.to_pylist(), paths.to_pylist()), pa.list_(pa.string())
    )


def _distribute_shards(rules_df: DataFrame, num_shards: int) -> list[str | None]:
    """Build each shard in a task, then distribute the files one at a time with `addFile`."""
    spark = rules_df.sparkSession
    ship_package_to_executors(spark)

    def build_shard(key: tuple[pa.Scalar, ...], shard_rules: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": [key[0].as_py()],
                "content": [RuleShard.file_content(shard_rules)],
            }
        )

    hashed_df = rules_df.withColumn("digest", xxhash64("rule"))
    by_shard = hashed_df.withColumn("shard", pmod("digest", lit(num_shards))).groupBy(
        "shard"
    )
    shards_df = materialize(
        by_shard.applyInArrow(build_shard, "shard BIGINT, content BINARY")
    )
    folder = create_scratch_folder(spark, "url-rules")
    file_names = [None] * num_shards
    for shard_id, content in shards_df.toLocalIterator():
        file_names[shard_id] = f"url-rules-{uuid.uuid4().hex}.arrow"
        write_file_atomically(spark, f"{folder}/{file_names[shard_id]}", content)
        spark.sparkContext.addFile(f"{folder}/{file_names[shard_id]}")
    return file_names


def _probe_shards(shard_files: Sequence[str | None], shapes: RuleShapes) -> Column:
    """Look up each row's candidate keys in the shards and return the highest-precedence match."""

    @arrow_udf(_MATCH_SCHEMA)
    def match_rule_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        shard_paths = {
            shard_id: SparkFiles.get(name)
            for shard_id, name in enumerate(shard_files)
            if name
        }
        shards = {shard_id: RuleShard(path) for shard_id, path in shard_paths.items()}
        for hosts, paths in batches:
            candidate_lists = _generate_candidate_rules(hosts, paths, shapes)
            keys = candidate_lists.flatten()
            hashes = (xxh64_intdigest(key, _DIGEST_SEED) for key in keys.to_pylist())
            digests = np.fromiter(hashes, np.uint64, len(keys)).view(np.int64)
            shard_ids = digests % len(shard_files)
            is_match, is_blocked = np.zeros((2, len(keys)), bool)
            for shard_id, shard in shards.items():
                key_indices = np.flatnonzero(shard_ids == shard_id)
                positions = shard.find(digests[key_indices], keys.take(key_indices))
                is_match[key_indices] = positions >= 0
                is_blocked[key_indices[positions >= 0]] = shard.rules["blocks"].take(
                    positions[positions >= 0]
                )
            hits = np.flatnonzero(is_match)
            row_indices = pc.list_parent_indices(candidate_lists).to_numpy()
            matched_rows, first_hits = np.unique(row_indices[hits], return_index=True)
            best_indices = np.full(len(candidate_lists), -1)
            best_indices[matched_rows] = hits[first_hits]
            candidates = pa.StructArray.from_arrays(
                [keys, pa.array(is_blocked)], ["rule", "blocks"]
            )
            yield candidates.take(pa.array(best_indices, mask=best_indices < 0))

    return match_rule_udf("host", "path")


def _join_rules(parsed_df: DataFrame, index: RuleIndex) -> DataFrame:
    """Find the same matches as `_probe_shards` by joining on the rule key."""
    shapes = index.shapes

    @arrow_udf("ARRAY<STRING>")
    def candidate_rules_udf(hosts: pa.Array, paths: pa.Array) -> pa.Array:
        return _generate_candidate_rules(hosts, paths, shapes)

    distinct_urls_df = parsed_df.select("host", "path").distinct()
    candidates_df = distinct_urls_df.select(
        "*", posexplode(candidate_rules_udf("host", "path")).alias("order", "rule")
    )
    best_match = min_by(struct("rule", "blocks"), "order").alias("found")
    # Salt the join: every URL has its top-level domain as a candidate, so the join key is skewed.
    matches_df = salted_join(materialize(candidates_df), index.rules, ["rule"])
    best_matches_df = matches_df.groupBy("host", "path").agg(best_match)
    return parsed_df.join(materialize(best_matches_df), ["host", "path"], "left")
