"""Query plans that run the corpus operators with production settings on a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lower, lpad

from tillstream.llm.class_model import fit_class_model, score_documents
from tillstream.llm.decontamination import flag_contaminated
from tillstream.llm.extraction import (
    extract_main_text,
    fit_token_weights,
    label_by_markup,
)
from tillstream.llm.language import fit_language_model, identify_languages
from tillstream.llm.packing import pack_mixture
from tillstream.llm.retrieval import top_inner_products
from tillstream.llm.simhash import find_near_duplicate_groups
from tillstream.llm.tokenizing import get_tokenizer_path
from tillstream.llm.url_filter import build_rule_index, classify_urls
from tillstream.sources.tables import table_path

# URL allow/block rules for the corpus, as (host, path, verdict).
URL_RULES = """
    VALUES ('org', '/', 'allow'),
           ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'),
           ('com', '/de/', 'block')"""


def read_corpus_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read all columns of a Parquet table from the `tables` directory."""
    return spark.read.parquet(table_path(tables, name))


def class_model_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Score all documents with a class-based bigram model trained on six of seven folds."""
    docs = read_corpus_table(spark, tables, "documents")
    held_out = _is_in_fold(2, of=7)
    scores = score_documents(docs, fit_class_model(docs.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def packed_pieces(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and checksum."""
    pieces = pack_mixture(
        read_corpus_table(spark, tables, "documents"), get_tokenizer_path()
    )
    return with_checksums(pieces).drop("ids")


def with_checksums(pieces: DataFrame) -> DataFrame:
    """Add `ids_crc32` to the output of `pack_mixture` so data loaders can verify the token ids."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )


def simhash_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's hex-encoded SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, tables, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def best_matching_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top 5 inner-product neighbors of every 50th embedding, quantized to 1/256 steps."""
    quantize_expr = "transform(embedding, x -> if(abs(x) < double('inf'), floor(256 * double(x)), NULL))"
    embeddings = read_corpus_table(spark, tables, "embeddings")
    vectors = embeddings.selectExpr("vec_id", f"{quantize_expr} AS embedding")
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def url_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each page's allow/block verdict under `URL_RULES`, along with the matching rule."""
    rules = spark.sql(URL_RULES).toDF("host", "path", "verdict")
    pages = read_corpus_table(spark, tables, "pages").select("page_id", "url")
    return classify_urls(pages, build_rule_index(rules)).drop("url")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict the language of all documents with a model trained on two of three folds."""
    docs = read_corpus_table(spark, tables, "documents")
    held_out = _is_in_fold(1, of=3)
    model = fit_language_model(docs.filter(~held_out))
    texts = docs.select("doc_id", held_out.alias("held_out"), "text")
    return identify_languages(texts, model).drop("text")


def page_texts(spark: SparkSession, tables: str) -> DataFrame:
    """Extract each page's main text using token weights fitted on pages labeled by their markup."""
    pages = read_corpus_table(spark, tables, "pages")
    texts = extract_main_text(pages, fit_token_weights(label_by_markup(pages)))
    return texts.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


def benchmark_contamination(spark: SparkSession, tables: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, and locate the match."""
    docs = read_corpus_table(spark, tables, "documents")
    return flag_contaminated(docs, read_corpus_table(spark, tables, "benchmark"))


def _is_in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
