"""Pipeline that turns raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage takes (spark, docs, sf_dir), where `sf_dir` is the input table directory. Its output
is materialized as Parquet in the shared checkpoint directory and read back by the next stage.
"""

import sys

from pyspark.sql import DataFrame, SparkSession

from tillstream.llm.decontamination import drop_contaminated
from tillstream.llm.language import drop_unidentified, fit_language_model
from tillstream.llm.packing import assemble_sequences, pack_mixture
from tillstream.llm.plans import read_corpus_table, with_checksums
from tillstream.llm.simhash import drop_near_duplicates
from tillstream.llm.tokenizing import get_tokenizer_path
from tillstream.scratch import materialize
from tillstream.session import build_session


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain no letters or whose language is ambiguous."""
    return drop_unidentified(docs, fit_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest ID in each near-duplicate group."""
    return drop_near_duplicates(docs, shingle_words=4, radius=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain at least half of a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into segments and pack them so each sequence matches the source mixture."""
    return with_checksums(pack_mixture(docs, get_tokenizer_path()))


STAGES = [
    ("language_id", keep_identified),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table and return the packed segments."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    assemble_sequences(run(build_session("corpus-pipeline"), tables)).write.parquet(
        output
    )
