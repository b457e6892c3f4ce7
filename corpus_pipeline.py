"""Pipeline that turns raw documents into token ids for training.

Each stage consumes the output of the previous one. Its result is checkpointed to shared storage
and read back, so losing an executor recomputes at most part of one stage.

Every stage processes texts of any length without truncation, treats duplicate rows identically, passes through
null and empty texts and rows without an id, and returns empty output for empty input. All stages except the last
preserve any additional columns, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm.boilerplate import drop_boilerplate
from gatelag.llm.corpus import read_corpus_table
from gatelag.llm.decontamination import drop_contaminated
from gatelag.llm.jobs import build_token_table
from gatelag.llm.near_duplicates import drop_near_duplicates
from gatelag.llm.toxicity import ToxicityModel
from gatelag.sources import storage
from gatelag.sources.tables import write_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts score 0 and are kept. Documents scoring exactly at the threshold are dropped.
    """
    model = ToxicityModel.fit(
        read_corpus_table(spark, sf_dir), read_corpus_table(spark, sf_dir, "labels")
    )
    return model.keep_clean(docs)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated within a source, drop boilerplate-only documents and recompute ``n_chars``.

    Null and blank texts, and texts without a source, are unchanged. Lines exactly at the ratio threshold are kept.
    """
    stripped_df = drop_boilerplate(docs, "source", count_as=None, keep_emptied=False)
    return stripped_df.withColumn("n_chars", F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per cluster at 80% five-word shingle similarity. Texts without words are kept."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark in ``sf_dir``. Null or empty texts and rows without an id are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text and check the encode/decode round trip. Null and empty texts produce no tokens."""
    return build_token_table(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_boilerplate),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("tokenization", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, deleting intermediate tables once they are no longer needed."""
    docs = read_corpus_table(spark, sf_dir)
    stage_dirs = [storage.new_scratch_folder(spark, name) for name, _ in STAGES]
    for index, (_, stage) in enumerate(STAGES):
        with storage.scratch_space(spark):
            docs = write_table(
                stage(spark, docs, sf_dir), stage_dirs[index], "documents"
            )
        if index:
            storage.delete_if_owned(spark, stage_dirs[index - 1])
    return docs
