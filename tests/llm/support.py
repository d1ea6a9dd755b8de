"""Helpers for building small test corpora. All texts defined here are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

# Column names the operators use internally, for testing collisions with input columns.
CONFLICTING_COLUMN_NAMES = (
    """fingerprint component_id root mask key row copy kept_id score word count ids
    queue slot ahead doc_tokens lang_pred ambiguous contaminated item_id seeds counts tokens id
    vector norm band rank host path rule verdict found turns""".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "  Two\tWORDS\n",
    "ÉCOLE école İstanbul STRAßE",
    "no\u00a0break\u2003space\x1cseparator\x85line",
    "a\x00b 😀 漢字かな 12.5% it's  two\n\n\nbreaks \n",
    "same same same same same same",
]


def prose(seed, num_words, syllables="ka lo mi nu pe ra si to vu ze"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def make_documents_df(spark, rows):
    return make_df(spark, DOCUMENT_SCHEMA, rows)


def make_edge_case_rows(long_text_words=30_000):
    """Return rows covering nulls in every column, empty and long texts, and duplicate rows/IDs."""
    rows = [(doc_id, text, "xx", "web") for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows.append((100, prose("long", long_text_words), None, None))
    rows += [(101, prose("twice", 40), "xx", "books")] * 2
    rows.append((None, prose("nameless", 40), "xx", "books"))
    return rows


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def reference_split_words(text):
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall("[^\x20\x09-\x0d]+", lowercased)


def read_stored_rows(data_dir, table, scale_factor="sf0.01"):
    return pq.read_table(f"{data_dir}/{scale_factor}/{table}.parquet").to_pylist()
