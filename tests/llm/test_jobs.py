"""End-to-end job tests on full tables, checked against reference SQL, labels and invariants."""

import zlib

import duckdb
import pandas as pd
import pytest

from gatelag.llm import jobs, statements
from gatelag.llm.__main__ import main
from tests.comparing import assert_same_rows, compute_roc_auc


@pytest.fixture(scope="module")
def docs(medium_data) -> pd.DataFrame:
    tables = (
        pd.read_parquet(f"{medium_data}/{name}.parquet")
        for name in ("documents", "labels")
    )
    return pd.merge(*tables, how="left").assign(
        crc=lambda pdf: [zlib.crc32(str(n).encode()) for n in pdf.doc_id]
    )


def joined(result_df, docs: pd.DataFrame) -> pd.DataFrame:
    result_pdf = result_df.toPandas()
    assert sorted(result_pdf.doc_id) == sorted(docs.doc_id)
    return result_pdf.merge(docs, on="doc_id")


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.group_near_duplicates, statements.NEAR_DUPLICATE_GROUPS),
        (jobs.search_embeddings, statements.TOP_INNER_PRODUCTS),
        (jobs.strip_boilerplate, statements.TEXTS_WITHOUT_BOILERPLATE),
    ],
    ids=["near duplicates", "top k", "boilerplate"],
)
def test_job_matches_reference_sql(spark, medium_data, job, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{medium_data}/{name}.parquet'"
            )
        assert_same_rows(
            job(spark, medium_data), connection.sql(statement).to_arrow_table()
        )


def test_identifies_languages_of_held_out_documents(spark, medium_data, docs):
    actual = joined(jobs.identify_languages(spark, medium_data), docs)
    assert list(actual.held_out) == list(actual.crc % 5 == 0)
    assert (actual.lang == actual.lang_pred)[actual.held_out].mean() > 0.98


@pytest.mark.parametrize(
    ("job", "label", "fold", "folds", "threshold", "area"),
    [
        (jobs.score_toxicity, "toxic", 1, 3, 0.7, 0.9),
        (jobs.score_quality, "quality", 0, 5, 0.3, 0.98),
    ],
)
def test_classifier_meets_held_out_auc_and_accuracy(
    spark, medium_data, docs, job, label, fold, folds, threshold, area
):
    actual = joined(job(spark, medium_data), docs)
    assert list(actual.held_out) == list(actual.crc % folds == fold)
    assert (
        list(actual.predicted) == list(actual.score >= threshold)
        and actual.score.between(0, 1).all()
    )
    held_out = actual[actual.held_out].dropna(subset=label)
    assert compute_roc_auc(held_out[label], held_out.score) > area
    assert (held_out[label] == held_out.predicted).mean() > 0.93


def test_shards_are_balanced_by_byte_size(spark, medium_data, docs):
    actual = joined(jobs.shard_documents(spark, medium_data), docs)
    assert list(actual["size"]) == [len(text.encode()) + 8 for text in actual.text]
    assert list(actual.text_crc32) == [
        zlib.crc32(text.encode()) for text in actual.text
    ]
    sizes = actual.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(24))
        and (sizes - sizes.mean()).abs().max() < actual["size"].max()
    )


def test_contamination_matches_substring_search(spark, medium_data, docs):
    actual = joined(jobs.find_contamination(spark, medium_data), docs)
    items = (
        pd.read_parquet(f"{medium_data}/benchmark.parquet")
        .set_index("item_id")
        .text.str.lower()
    )
    expected = [
        [item_id for item_id, item in items.items() if item in text]
        for text in actual.text.str.lower()
    ]
    assert list(map(list, actual.item_ids)) == expected and any(expected)


def test_detects_licence_notices(spark, medium_data, docs):
    actual = joined(jobs.find_licences(spark, medium_data), docs)
    assert list(actual.licences.map(len) > 0) == list(
        actual.text.str.contains("(?i)license|rights reserved")
    )


def test_cli_runs_job_and_saves_output(spark, medium_data, docs, tmp_path):
    assert main(["tokenize_documents", medium_data, "--save", str(tmp_path)]) == 0
    actual = joined(
        spark.read.parquet(str(tmp_path / "tokenize_documents.parquet")), docs
    )
    assert actual.round_trip.all() and list(actual.n_tokens) == list(
        actual.token_ids.map(len)
    )
