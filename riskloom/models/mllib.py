"""The bridge to ``pyspark.ml``: matrices as vectors, and any MLlib classifier as a candidate."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, from_json, get, lit
from pyspark.sql.types import StructField, StructType


def with_vectors(matrix: DataFrame) -> DataFrame:
    """The matrix with ``features`` as sparse MLlib vectors."""
    # SQL has no cast to the vector type; its JSON form is the way there that stays in the JVM.
    stored = expr(
        "to_json(named_struct('vector',"
        " struct(0Y AS type, features.size, features.indices, features.values)))"
    )
    parsed = from_json(stored, StructType([StructField("vector", VectorUDT())]))
    return matrix.withColumn("features", parsed["vector"])


@dataclass(frozen=True)
class MllibModel:
    """A fitted MLlib classifier that reads ``features`` and writes ``probability``."""

    fitted: PipelineModel

    def transform(self, matrix: DataFrame) -> DataFrame:
        """The matrix's other columns and the ``probability`` of the positive class."""
        kept = [name for name in matrix.columns if name != "features"]
        positive = coalesce(get(vector_to_array("probability"), 1), lit(0.0))
        scored = self.fitted.transform(with_vectors(matrix))
        return scored.select(*kept, positive.alias("probability"))


class Mllib:
    """The settings of an MLlib classifier: the estimator, and values for some of its params."""

    def __init__(self, estimator: Estimator, **params):
        self.estimator, self.params = estimator, params

    def __repr__(self) -> str:
        listed = ", ".join(f"{name}={value!r}" for name, value in self.params.items())
        return f"{type(self.estimator).__name__}({listed})"

    def fit(self, vectors: DataFrame, held_out: int | None) -> MllibModel:
        """Train on the rows of a training set, given `with_vectors`, outside one fold."""
        rows = vectors.filter(~col("fold").eqNullSafe(held_out))
        values = {
            self.estimator.getParam(name): value for name, value in self.params.items()
        }
        return MllibModel(Pipeline(stages=[self.estimator.copy(values)]).fit(rows))
