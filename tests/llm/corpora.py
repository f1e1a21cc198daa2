"""Small test corpora. All texts are synthetic."""

import os
import random

import pyarrow.parquet as pq

from tests.support import make_df

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    " \t\r\n\v\f",
    "one",
    "Two Words",
    "  padded   and\tspaced  ",
    "12 345 -- !!",
    "ÄÖÜ Straße İstanbul ΟΔΟΣ é ́x",
    "no break wide\u0085next line\x1cfield",
    "日本語のテキスト。 🙂🧪 \U0010ffff \x00 nul",
    "it's <|endoftext|> <s> <0x41> ' s",
    "windows\r\nline ends\r\n",
    "x" * 3000,
]

# Column names that could collide with the operators' internal columns.
CLASHING_NAMES = [
    "row",
    "doc",
    "lines",
    "node",
    "lane",
    "start",
    "size",
    "stream",
    "count",
    "_keys",
    "a.b",
]


def make_documents(spark, texts, num_partitions=3):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or plain texts indexed from 0."""
    pairs = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    rows = [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in pairs]
    return make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(num_partitions)


def make_skewed_id_documents(spark, num_docs=3000):
    """Build distinct documents where a third have a null ID and another third share one ID."""
    return make_documents(
        spark, [([None, 7, i][i % 3], f"text {i}") for i in range(num_docs)]
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_NAMES))


def clashing_columns_preserved(rows):
    return all(row[name] == "mine" for row in rows for name in CLASHING_NAMES)


def generate_text(seed, num_words):
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ten", "sur", "va", "ri", "on", "pel", "du"]
    return (
        " ".join("".join(rng.choices(syllables, k=3)) for _ in range(num_words)) + "."
    )


def get_test_data_dir(name="sf0.01"):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def read_stored_rows(table="documents", name="sf0.01"):
    return pq.read_table(f"{get_test_data_dir(name)}/{table}.parquet").to_pylist()
