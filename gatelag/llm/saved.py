"""Model persistence, so that a model can be trained once and reused on later batches of a corpus."""

from __future__ import annotations

import io
from dataclasses import fields
from typing import Self

import numpy as np
from pyspark.sql import SparkSession

from gatelag.errors import InputError
from gatelag.sources import storage


class Saveable:
    """Mixin that serialises a dataclass of arrays and numbers as a NumPy archive, so loading executes no code."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to any file system that Spark supports. An existing file is never overwritten."""
        if storage.exists(spark, path):
            raise InputError(f"{path} exists already")
        buffer = io.BytesIO()
        np.savez_compressed(buffer, **vars(self))
        storage.write_bytes(spark, path, buffer.getvalue())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``. Its scores are identical to those of the original."""
        file_df = spark.read.format("binaryFile").load(
            storage.require_path(spark, path, "the saved model")
        )
        with np.load(io.BytesIO(file_df.first().content)) as archive:
            if set(archive) != {field.name for field in fields(cls)}:
                raise InputError(f"{path} holds no {cls.__name__}")
            return cls(
                **{
                    name: values if values.ndim else values.item()
                    for name, values in archive.items()
                }
            )
