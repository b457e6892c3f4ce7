"""Batch jobs that run each corpus operator on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gatelag.llm import (
    boilerplate,
    decontamination,
    licences,
    sharding,
    spelling,
    tokenization,
    top_k,
    toxicity,
)
from gatelag.llm.corpus import in_fold, read_corpus_table
from gatelag.llm.language import LanguageModel
from gatelag.llm.minhash import JaccardSimilarity
from gatelag.llm.near_duplicates import find_near_duplicates
from gatelag.llm.neighbours import NeighbourIndex
from gatelag.llm.periodic_runs import RepetitionCriteria, collapse_runs
from gatelag.llm.quality import QualityModel
from gatelag.sources.storage import resolve_output_folder

# Bytes each document occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 8


def _build_predictions(
    scored_docs: DataFrame, held_out: Column, threshold: float, *extra_columns: str
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        *extra_columns,
    )


def identify_languages(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Train a language classifier on four fifths of the documents and predict the language of every document."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 5)
    predictions = LanguageModel.fit(docs.filter(~held_out), model_path).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def group_near_duplicates(
    spark: SparkSession, data_dir: str, percent: int = 85
) -> DataFrame:
    """Give each document its group of near duplicates, and mark the one of each group that is kept."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), JaccardSimilarity(percent)
    )


def shard_documents(
    spark: SparkSession, data_dir: str, shards: int = 24, output_dir: str | None = None
) -> DataFrame:
    """Assign documents to byte-balanced shards by language and length. Write the shards if ``output_dir`` is set."""
    docs = read_corpus_table(spark, data_dir)
    text = F.coalesce("text", F.lit(""))
    size = F.octet_length(text).cast("bigint") + RECORD_OVERHEAD_BYTES
    hashes = F.crc32(text).alias("text_crc32"), F.xxhash64("text").alias("text_hash")
    metadata = docs.select("doc_id", "lang", size.alias("size"), *hashes)
    assignment = sharding.assign_shards(
        metadata, ("lang", "size"), shards, group="text_hash"
    )
    if output_dir:
        sharding.write_shards(
            docs, assignment, resolve_output_folder(spark, data_dir, output_dir)
        )
    balance_metric = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return assignment.select(
        "doc_id", "size", "text_crc32", balance_metric, "shard", "slot", grown_shard
    )


def score_toxicity(
    spark: SparkSession, data_dir: str, threshold: float = toxicity.TOXICITY_THRESHOLD
) -> DataFrame:
    """Train a toxicity model on two thirds of the labels, then score every document and tag its toxic spans."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(1, 3)
    model = toxicity.ToxicityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _build_predictions(model.tag(docs), held_out, threshold, "spans")


def find_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document quotes the benchmark."""
    docs = read_corpus_table(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.summarise_contamination(
        docs, decontamination.find_quotations(docs, benchmark)
    )


def find_licences(
    spark: SparkSession, data_dir: str, licence_dir: str | None = None
) -> DataFrame:
    """Detect the licences each document declares, using the built-in catalogue and any files in ``licence_dir``."""
    catalogue = licences.built_in_catalogue(spark)
    if licence_dir:
        catalogue = catalogue.unionByName(
            licences.read_catalogue(spark, licence_dir), allowMissingColumns=True
        )
    return licences.scan_licences(read_corpus_table(spark, data_dir), catalogue)


def score_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Train a quality model on four fifths of the labels and score every document."""
    docs = read_corpus_table(spark, data_dir)
    held_out = in_fold(0, 5)
    model = QualityModel.fit(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return _build_predictions(model.score(docs), held_out, threshold)


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Find the top ``k`` matches by inner product for each embedding whose id is a multiple of ``query_every``."""
    vectors = top_k.quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k.top_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )


def tokenize_documents(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Encode every document as token ids and check that they round-trip to the original text."""
    return build_token_table(read_corpus_table(spark, data_dir), model_path)


def build_token_table(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    n_tokens = F.coalesce(F.array_size("token_ids"), F.lit(0)).cast("bigint")
    return tokenization.encode(docs, model_path).select(
        "doc_id", n_tokens.alias("n_tokens"), "round_trip", "token_ids"
    )


def strip_boilerplate(
    spark: SparkSession, data_dir: str, max_ratio: float = boilerplate.MAX_RATIO
) -> DataFrame:
    """Remove lines that appear in more than ``max_ratio`` of the documents from the same source."""
    stripped = boilerplate.drop_boilerplate(
        read_corpus_table(spark, data_dir), "source", max_ratio
    )
    return stripped.select("doc_id", "source", "text", "lines_dropped")


def group_spellings(
    spark: SparkSession, data_dir: str, min_count: int = spelling.MIN_COUNT
) -> DataFrame:
    """Give each word of the documents the far more frequent word of which it is a spelling variant, if there is one."""
    words = spelling.extract_words(read_corpus_table(spark, data_dir))
    return spelling.group_variants(spelling.count_words(words, min_count=min_count))


def collapse_loops(
    spark: SparkSession, data_dir: str, min_words: int = RepetitionCriteria.min_words
) -> DataFrame:
    """Collapse runs of repeated text in each document and report their positions."""
    collapsed = collapse_runs(
        read_corpus_table(spark, data_dir),
        RepetitionCriteria(min_words),
        collapsed_as="text",
    )
    return collapsed.select("doc_id", "text", "runs")


def find_neighbours(
    spark: SparkSession,
    data_dir: str,
    k: int = 5,
    query_every: int = 50,
    output_dir: str | None = None,
) -> DataFrame:
    """Find the ``k`` nearest neighbours by cosine for each embedding whose id is a multiple of ``query_every``.

    Also save the index if ``output_dir`` is set.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    index = NeighbourIndex.build(embeddings)
    if output_dir:
        index.save(resolve_output_folder(spark, data_dir, output_dir))
    return index.search(embeddings.filter(F.col("vec_id") % query_every == 0), k)
