"""Bounded stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gatelag.sources.tables import materialize

_HASH_RANGE = 2**40
_CLASSES = (False, True)


@dataclass(frozen=True)
class StratifiedSample:
    """A sample of at most ``documents`` documents and ``text_bytes`` bytes from each of the two classes.

    Documents are sampled by a hash of their id, so the result is independent of partitioning and row
    order. Texts are never truncated; any text larger than a quarter of ``text_bytes`` is skipped.
    """

    documents: int = 4000
    text_bytes: int = 8 * 2**20
    seed: int = 42

    def draw(
        self, docs: DataFrame, labels: DataFrame, label: str
    ) -> tuple[pa.Array, np.ndarray]:
        """Return distinct texts and whether each has label 1. Rows without an id or a 0/1 label are ignored."""
        valid_labels = labels.where(
            F.col("doc_id").isNotNull() & F.col(label).cast("double").isin(0, 1)
        ).select(
            "doc_id",
            F.col(label).cast("boolean").alias("positive"),
            F.pmod(F.xxhash64("doc_id", F.lit(self.seed)), F.lit(_HASH_RANGE)).alias(
                "draw"
            ),
        )
        # Downsample each class to about twice the limit first, so that few rows are shuffled and sorted.
        class_counts = valid_labels.agg(
            *(
                F.approx_count_distinct(F.when(F.col("positive") == c, F.col("doc_id")))
                for c in _CLASSES
            )
        )
        negatives, positives = (
            valid_labels.where(
                (F.col("positive") == positive)
                & (F.col("draw") < 2 * _HASH_RANGE * self.documents / max(count, 1))
            )
            .distinct()
            .orderBy("draw", "doc_id")
            .limit(self.documents)
            for positive, count in zip(_CLASSES, class_counts.first(), strict=True)
        )
        texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        candidates = texts.join(
            F.broadcast(negatives.union(positives)), "doc_id"
        ).withColumn("size", F.octet_length("text"))
        candidates = materialize(
            candidates.where(F.col("size") <= self.text_bytes // 4)
        )

        sizes_pdf = (
            candidates.select("positive", "draw", "size")
            .distinct()
            .toPandas()
            .sort_values("draw")
        )
        over_budget = sizes_pdf[
            sizes_pdf.groupby("positive")["size"].cumsum() > self.text_bytes
        ]
        cutoffs = over_budget.groupby("positive")["draw"].min().to_dict()
        cutoff = F.when(F.col("positive"), cutoffs.get(True, _HASH_RANGE)).otherwise(
            cutoffs.get(False, _HASH_RANGE)
        )
        sampled = (
            candidates.where(F.col("draw") < cutoff)
            .groupBy("text", "positive")
            .agg(F.min("draw").alias("draw"))
            .toArrow()
        )
        sampled = sampled.sort_by(
            [("draw", "ascending"), ("positive", "ascending"), ("text", "ascending")]
        )
        return sampled["text"].combine_chunks(), sampled["positive"].to_numpy().astype(
            bool
        )
