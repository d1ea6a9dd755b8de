"""Token totals by source, language and tokenizer version, updated incrementally by signed deltas."""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, col, expr, lit, struct

from tillstream.llm.batches import ship_package_to_executors, slice_by_text_bytes
from tillstream.llm.tokenizing import CHUNK_BYTES, broadcast_encoder
from tillstream.llm.words import tokenize_words
from tillstream.scratch import materialize
from tillstream.sources.files import create_empty_df, read_parquet
from tillstream.sources.keyed_table import KeyedTable

_COUNTS_SCHEMA = """doc_id BIGINT, source STRING, lang STRING,
    counts ARRAY<STRUCT<tokenizer: STRING, tokens: BIGINT>>"""
_TOTALS_SCHEMA = (
    "source STRING, lang STRING, tokenizer STRING, documents BIGINT, tokens BIGINT"
)


def count_tokens(docs: DataFrame, tokenizers: Mapping[str, str | None]) -> DataFrame:
    """Return each row's `doc_id`, `source`, `lang` and a `counts` array of (`tokenizer`, `tokens`).

    `tokenizers` maps each version name to the path of its `tokenizers` JSON file, or to `None` for
    whitespace tokenization. Null and empty texts have 0 tokens, and long texts are not truncated.
    Other columns are ignored.
    """
    counts = _token_counts_column(docs.sparkSession, list(tokenizers.values()))
    tokenizer_names = lit(list(tokenizers)).cast("array<string>")
    return docs.select(
        expr("bigint(doc_id) AS doc_id"),
        expr("string(source) AS source"),
        expr("string(lang) AS lang"),
        arrays_zip(tokenizer_names.alias("tokenizer"), counts.alias("tokens")).alias(
            "counts"
        ),
    )


@dataclass(frozen=True)
class TokenRollup:
    """Token totals stored under `path`, with a ledger table of each document's contribution.

    A batch subtracts the existing ledger rows of the affected documents and adds their new rows.
    Other documents are not re-tokenized or re-aggregated. The new totals are staged as a snapshot
    and published by the ledger commit, so each batch is atomic. Concurrent writers are not
    supported.
    """

    spark: SparkSession
    path: str

    def totals(self) -> DataFrame:
        """Return the `documents` and `tokens` totals per `source`, `lang` and `tokenizer`.

        The result is empty before the first commit. A null source or language forms its own group.
        Groups with no documents are omitted.
        """
        snapshot = self._ledger.latest_note()
        return read_parquet(
            self.spark, _TOTALS_SCHEMA, [f"{self.path}/{snapshot}"] if snapshot else []
        )

    def commit(
        self,
        batch_id: str,
        counts: DataFrame | None = None,
        deletes: DataFrame | None = None,
    ) -> bool:
        """Apply a batch idempotently. Return False if `batch_id` was already applied, else True.

        Args:
            batch_id: Batch identifier consisting of letters, digits and `_.-`.
            counts: Output of `count_tokens` to upsert. Each row inserts a document or fully
                replaces it. Rows are deduplicated by id, keeping the greatest row. Rows with a
                null id are all added to the totals and cannot be updated later.
            deletes: The `doc_id` values to delete. Unknown, null and duplicate ids are ignored.
                If a document is also in `counts`, the upsert takes precedence.
        """
        if not batch_id:
            raise ValueError("a batch needs an id")
        if self._ledger.has_applied(batch_id):
            return False
        counts = materialize(
            create_empty_df(self.spark, _COUNTS_SCHEMA) if counts is None else counts
        )
        upserts = materialize(
            counts.filter("doc_id IS NOT NULL")
            .groupBy("doc_id")
            .agg(F.max(struct("source", "lang", "counts")).alias("row"))
            .select("doc_id", "row.*")
        )
        deleted_ids = (counts.limit(0) if deletes is None else deletes).selectExpr(
            "bigint(doc_id)"
        )
        deleted_ids = materialize(deleted_ids.dropna().distinct())
        previous_counts = self._ledger.lookup(
            upserts.select("doc_id").union(deleted_ids)
        )
        deltas = (
            _to_signed_deltas(upserts, 1)
            .union(_to_signed_deltas(counts.filter("doc_id IS NULL"), 1))
            .union(_to_signed_deltas(previous_counts, -1))
        )
        totals = (
            deltas.union(self.totals())
            .groupBy("source", "lang", "tokenizer")
            .agg(expr("sum(documents) AS documents"), expr("sum(tokens) AS tokens"))
            .filter("documents != 0")
        )
        snapshot = f"totals/{uuid.uuid4().hex}"
        totals.write.parquet(f"{self.path}/{snapshot}")
        self._ledger.upsert(
            upserts, withdrawing=deleted_ids, label=batch_id, note=snapshot
        )
        return True

    @cached_property
    def _ledger(self) -> KeyedTable:
        return KeyedTable(self.spark, f"{self.path}/ledger", _COUNTS_SCHEMA, ["doc_id"])


def _to_signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    return counts.selectExpr("source", "lang", "inline(counts)").selectExpr(
        "source",
        "lang",
        "tokenizer",
        f"{sign}L AS documents",
        f"{sign} * coalesce(tokens, 0) AS tokens",
    )


def _token_counts_column(
    spark: SparkSession, tokenizer_paths: list[str | None]
) -> Column:
    """Count the tokens in `text` for all tokenizers in one UDF, so the text is serialized once."""
    ship_package_to_executors(spark)
    encoder_loaders = [
        path and broadcast_encoder(spark, path) for path in tokenizer_paths
    ]

    @arrow_udf("ARRAY<BIGINT>")
    def token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_slice in slice_by_text_bytes(batch, CHUNK_BYTES):
                texts = batch[chunk_slice]
                counts = np.empty((len(texts), len(encoder_loaders)), np.int64)
                for column, get_encoder in zip(counts.T, encoder_loaders):
                    if get_encoder:
                        column[:] = np.diff(get_encoder().encode(texts)[1])
                    else:
                        column[:] = np.diff(tokenize_words(texts)[1]) - 1
                offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(
                    encoder_loaders
                )
                yield pa.ListArray.from_arrays(offsets, counts.ravel())

    return token_counts(col("text").cast("string"))
