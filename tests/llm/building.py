"""Builders for small test corpora. All words, texts and labels are synthetic."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.operators.columns import literal_table

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": ("th", "ing", "er", "ou", "sh", "ly", "wh", "ea", "nd", "st"),
    "bb": ("sch", "ung", "keit", "ö", "ei", "pf", "zu", "ach", "ver", "ü"),
    "cc": ("ción", "ñ", "os", "ado", "que", "rr", "ía", "ez", "ga", "bo"),
    "dd": ("ра", "ни", "ко", "ст", "ов", "ел", "жи", "ты", "ма", "чу"),
}
# Names the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "score",
    "spans",
    "lang_pred",
    "root",
    "label",
    "anchor",
    "tile",
    "digest",
    "first",
    "row",
    "page",
    "place",
    "content",
    "lines",
    "numbers",
    "site",
    "shard",
    "slot",
    "span",
    "key",
    "weight",
    "point",
    "count",
    "language",
    "token_ids",
    "round_trip",
    "found",
    "item_id",
    "licences",
    "draw",
    "positive",
    "kept",
    "n_shingles",
    "start",
)


def words(num_words: int, seed: int, lang: str = "aa") -> list[str]:
    rng = random.Random(f"{lang}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, lang: str = "aa") -> str:
    return " ".join(words(num_words, seed, lang))


def documents(spark, texts, lang="aa", source="site") -> DataFrame:
    """Build a documents DataFrame from texts (assigned IDs from 0) or (doc_id, text[, lang[, source]]) tuples."""
    records = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    full_records = [
        (*record, *(lang, source)[len(record) - 2 :], record[1] and len(record[1]) or 0)
        for record in records
    ]
    return literal_table(spark, full_records, DOCUMENTS_SCHEMA)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
