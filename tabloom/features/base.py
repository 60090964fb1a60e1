"""Dataclass-based versions of MLlib's ``Estimator`` and ``Model``, compatible with any ``pyspark.ml.Pipeline``.

Many estimators accept ``by``, an integer column of zero-based IDs for independent fits, such as cross-validation
folds. All fits are trained in the same passes over the data, and each row is transformed by the fit matching its ID.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields, replace
from typing import Any, ClassVar, Self

import numpy as np
from pyspark.ml import Estimator, Model, PipelineModel
from pyspark.ml.param import Param
from pyspark.ml.util import (
    DefaultParamsReader,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from tabloom.functions.numeric import feature_array
from tabloom.functions.sql_text import double_array_sql, quoted
from tabloom.operators.lookup import Lookup

# Models read a features column (array<double>, or an MLlib vector for wide data) and add a double prediction column.
FEATURES = "features"
PREDICTION = "prediction"


def fit_id_column(by: str | None) -> Column:
    """Return each row's fit ID, aliased as ``_fit``."""
    return (col(by) if by else lit(0)).alias("_fit")


def to_per_fit_list(state_by_fit: Mapping[int, Any], default: Any) -> list:
    """Convert per-fit state to a list indexed by fit ID, using ``default`` for fits with no rows."""
    return [
        state_by_fit.get(fit_id, default)
        for fit_id in range(max(state_by_fit, default=0) + 1)
    ]


def per_fit_lookup_sql(values: Sequence, by: str | None) -> str:
    """Build SQL that indexes ``values`` by the row's fit ID. Each element is a double or a list of doubles."""
    return f"get({double_array_sql(values)}, {quoted(by) if by else 0})"


@dataclass(eq=False)
class Learner(Estimator):
    """Base class for estimators whose parameters are dataclass fields.

    Each field is exposed as an MLlib param via ``getParam(name)``, so ``fit`` and Spark's tuning tools can override it.
    """

    def __post_init__(self) -> None:
        super().__init__()

    @property
    def params(self) -> list[Param]:
        return [self.getParam(field.name) for field in fields(self)]

    def hasParam(self, paramName: str) -> bool:
        return paramName in {field.name for field in fields(self)}

    def getParam(self, paramName: str) -> Param:
        if not self.hasParam(paramName):
            raise ValueError(f"{type(self).__name__} has no setting {paramName!r}")
        return Param(self, paramName, f"the {paramName} of {type(self).__name__}")

    def isSet(self, param: str | Param) -> bool:
        return self.hasParam(self._resolveParam(param).name)

    def getOrDefault(self, param: str | Param) -> Any:
        return getattr(self, self._resolveParam(param).name)

    def set(self, param: Param, value: Any) -> None:
        setattr(self, self._resolveParam(param).name, value)

    def explainParam(self, param: str | Param) -> str:
        return f"{self._resolveParam(param).name}: {self.getOrDefault(param)!r}"

    def extractParamMap(
        self, extra: Mapping[Param, Any] | None = None
    ) -> dict[Param, Any]:
        return {
            **{param: self.getOrDefault(param) for param in self.params},
            **(extra or {}),
        }

    def copy(self, extra: Mapping[Param, Any] | None = None) -> Self:
        """Return a copy with the ``extra`` params applied to this estimator and any nested estimators."""
        param_values = {
            param.name: (extra or {}).get(param, getattr(self, param.name))
            for param in self.params
        }
        nested = {
            name: value.copy(extra)
            for name, value in param_values.items()
            if isinstance(value, Estimator)
        }
        clone = replace(self, **param_values | nested)
        clone.uid = self.uid
        return clone


@dataclass(eq=False)
class Fitted(Model, MLReadable, MLWritable):
    """Base class for models whose state is dataclass fields, which round-trip exactly through ``save`` and ``load``."""

    kinds: ClassVar[dict[str, type]] = {}

    def __init_subclass__(cls) -> None:
        super().__init_subclass__()
        Fitted.kinds[f"{cls.__module__}.{cls.__name__}"] = cls

    def __post_init__(self) -> None:
        super().__init__()

    def write(self) -> MLWriter:
        return _StateWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _StateReader()


class _StateWriter(MLWriter):
    """Serialises plain state as one JSON line and saves DataFrames and MLlib models to sibling directories."""

    def __init__(self, model: Fitted):
        super().__init__()
        self.model = model
        self.parts = 0

    def saveImpl(self, path: str) -> None:
        state = json.dumps(self._encode(self.model, path))
        self.sparkSession.range(1, numPartitions=1).select(lit(state)).write.text(
            f"{path}/metadata"
        )

    def _new_part(self) -> str:
        self.parts += 1
        return f"part_{self.parts}"

    def _encode(self, value: Any, path: str) -> Any:
        match value:
            case Fitted():
                state = {
                    field.name: self._encode(getattr(value, field.name), path)
                    for field in fields(value)
                }
                return {
                    "class": f"{type(value).__module__}.{type(value).__name__}",
                    "state": state,
                }
            case PipelineModel():
                return {"stages": self._encode(value.stages, path)}
            case MLWritable():
                value.save(f"{path}/{(part := self._new_part())}")
                return {"mllib": part}
            case Lookup():
                return {"lookup": self._encode(value.table, path), "size": value.size}
            case DataFrame():
                value.write.parquet(f"{path}/{(part := self._new_part())}")
                return {"table": part}
            case np.ndarray():
                return {
                    "array": value.ravel().tolist(),
                    "shape": value.shape,
                    "dtype": value.dtype.name,
                }
            case dict():
                return {"items": self._encode(list(value.items()), path)}
            case list() | tuple():
                return [self._encode(item, path) for item in value]
        return value


class _StateReader(MLReader):
    """Loads a model saved by ``_StateWriter``."""

    def load(self, path: str) -> Fitted:
        return self._decode(
            json.loads(self.sparkSession.read.text(f"{path}/metadata").first()[0]), path
        )

    def _decode(self, value: Any, path: str) -> Any:
        match value:
            case {"class": cls_name, "state": state}:
                return Fitted.kinds[cls_name](
                    **{name: self._decode(item, path) for name, item in state.items()}
                )
            case {"stages": stages}:
                return PipelineModel(self._decode(stages, path))
            case {"mllib": part}:
                return DefaultParamsReader.loadParamsInstance(
                    f"{path}/{part}", self.sparkSession
                )
            case {"lookup": table, "size": size}:
                return Lookup(self._decode(table, path), size)
            case {"table": part}:
                return self.sparkSession.read.parquet(f"{path}/{part}")
            case {"array": flat_values, "shape": shape, "dtype": dtype}:
                return np.array(flat_values, dtype).reshape(shape)
            case {"items": items}:
                return dict(self._decode(items, path))
            case list():
                return [self._decode(item, path) for item in value]
        return value


@dataclass(eq=False)
class Bundle(Fitted):
    """Saves a fitted pipeline as a single unit, avoiding the Spark job per stage that ``PipelineModel`` needs."""

    pipeline: PipelineModel

    def _transform(self, df: DataFrame) -> DataFrame:
        return self.pipeline.transform(df)


@dataclass(eq=False)
class DerivedColumnTransformer(Fitted):
    """Adds columns defined as SQL expressions, so the definitions are persisted with the model that uses them."""

    expressions: dict[str, str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns(
            {name: expr(expression) for name, expression in self.expressions.items()}
        )


@dataclass(eq=False)
class FeatureAssembler(Fitted):
    """Assembles numeric and boolean columns into the ``features`` array. Key and label columns are preserved."""

    columns: Sequence[str]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(FEATURES, feature_array(self.columns))
