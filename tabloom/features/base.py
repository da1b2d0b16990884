"""Base classes for defining ``pyspark.ml`` stages as dataclasses with per-field persistence."""

import dataclasses
import importlib
import io
from abc import abstractmethod
from collections.abc import Mapping, Sequence
from typing import Any

import numpy as np
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.util import MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import struct
from pyspark.sql.types import StructType

from tabloom.concurrency import run_concurrently
from tabloom.sources.storage import (
    exists,
    read_bytes,
    read_json,
    write_bytes,
    write_json,
)

_TRUSTED_MODULES = ("tabloom.", "pyspark.ml.")


class Saved(MLReadable, MLWritable):
    """Mixin that persists dataclass fields: DataFrames as Parquet, models natively, arrays as NPY, the rest as JSON."""

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class DataclassEstimator(Estimator):
    """An estimator whose parameters are dataclass fields."""

    def __post_init__(self) -> None:
        Estimator.__init__(self)


class AggregateEstimator(DataclassEstimator):
    """An estimator fitted from global aggregates only, so several can share a single scan."""

    @abstractmethod
    def aggregates(self) -> list[Column]:
        """Return the aggregate expressions to compute over the training data."""

    @abstractmethod
    def model_from(self, values: Sequence[Any]) -> Model:
        """Build the model from the computed values of :meth:`aggregates`."""

    def _fit(self, dataset: DataFrame) -> Model:
        return self.model_from(dataset.agg(*self.aggregates()).first())


def fit_independent_stages(
    stages: Sequence[Estimator | Transformer], dataset: DataFrame
) -> PipelineModel:
    """Fit a pipeline, using a single scan for all aggregate estimators. No stage may depend on another's output."""
    agg_stages = [stage for stage in stages if isinstance(stage, AggregateEstimator)]
    agg_row = (
        dataset.agg(*[struct(*stage.aggregates()) for stage in agg_stages]).first()
        if agg_stages
        else ()
    )
    models = {
        stage: stage.model_from(values)
        for stage, values in zip(agg_stages, agg_row, strict=True)
    }
    return Pipeline(stages=[models.get(stage, stage) for stage in stages]).fit(dataset)


class DataclassModel(Model, Saved):
    """A model whose fitted state is stored in dataclass fields."""

    def __post_init__(self) -> None:
        Model.__init__(self)


def _get_qualified_class_name(instance: object) -> str:
    return f"{type(instance).__module__}.{type(instance).__name__}"


def _import_class(name: str) -> type:
    if not name.startswith(_TRUSTED_MODULES):
        raise ValueError(f"Refusing to load a model of class {name}")
    module, _, class_name = name.rpartition(".")
    return getattr(importlib.import_module(module), class_name)


def _serialize_value(spark: SparkSession, value: Any, path: str) -> tuple[str, Any]:
    """Return a value's type tag and JSON payload, writing any non-JSON data under ``path``."""
    if isinstance(value, DataFrame):
        value.write.parquet(path)
        return "table", value.schema.jsonValue()
    if isinstance(value, MLWritable):
        value.save(path)
        return "model", _get_qualified_class_name(value)
    if isinstance(value, np.ndarray):
        np.save(buffer := io.BytesIO(), value)
        write_bytes(spark, f"{path}.npy", buffer.getvalue())
        return "array", None
    if isinstance(value, Mapping) and any(
        isinstance(item, MLWritable) for item in value.values()
    ):
        return "models", run_concurrently(
            lambda key: _serialize_value(spark, value[key], f"{path}/{key}"), value
        )
    return "json", value


def _deserialize_value(
    spark: SparkSession, type_tag: str, payload: Any, path: str
) -> Any:
    if type_tag == "table":
        return spark.read.schema(StructType.fromJson(payload)).parquet(path)
    if type_tag == "model":
        return _import_class(payload).load(path)
    if type_tag == "array":
        return np.load(io.BytesIO(read_bytes(spark, f"{path}.npy")))
    if type_tag == "models":
        return run_concurrently(
            lambda key: _deserialize_value(spark, *payload[key], f"{path}/{key}"),
            payload,
        )
    return payload


class _Writer(MLWriter):
    def __init__(self, instance: Saved):
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        spark = self.sparkSession
        if exists(spark, path):
            raise FileExistsError(
                f"{path} exists; replace it with write().overwrite().save()"
            )
        state = {
            field.name: _serialize_value(
                spark, getattr(self.instance, field.name), f"{path}/{field.name}"
            )
            for field in dataclasses.fields(self.instance)
        }
        write_json(
            spark,
            f"{path}/metadata",
            {"class": _get_qualified_class_name(self.instance), "state": state},
        )


class _Reader(MLReader):
    def load(self, path: str) -> Saved:
        spark = self.sparkSession
        metadata = read_json(spark, f"{path}/metadata")
        state = {
            name: _deserialize_value(spark, *entry, f"{path}/{name}")
            for name, entry in metadata["state"].items()
        }
        return _import_class(metadata["class"])(**state)
