"""Base class for preprocessing steps."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import asdict
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession


class Step(ABC):
    """Adds feature columns to a batch or streaming DataFrame without dropping or duplicating rows.

    Steps are dataclasses. Those with only JSON-serialisable fields can use the default ``save`` and ``load``.
    """

    @abstractmethod
    def apply(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with this step's feature columns added."""

    def save(self, directory: str) -> dict[str, Any]:
        """Write the step's tables, if any, and return its JSON-serialisable settings."""
        return asdict(self)

    @classmethod
    def load(
        cls, spark: SparkSession, directory: str, settings: dict[str, Any]
    ) -> Self:
        """Restore a step persisted by ``save``."""
        return cls(**settings)
