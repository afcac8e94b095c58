"""MLlib pipeline stages for the feature encoding, so other estimators can use the same features."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.ml import Estimator, Model, Pipeline
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from crashlens.models.encoding import CATEGORICAL_FEATURES, FeatureEncoding
from crashlens.models.polynomial import DEGREE, input_vector


class FeatureEncoderModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Transformer that adds the ``inputs`` vector column to cleaned collisions."""

    layout = Param(
        Params._dummy(), "layout", "the columns and levels of the fitted encoding"
    )

    @property
    def encoding(self) -> FeatureEncoding:
        """The fitted encoding."""
        return FeatureEncoding(**self.getOrDefault(self.layout))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.select("*", input_vector(self.encoding, "inputs"))


class FeatureEncoder(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator that fits a ``FeatureEncoding`` on cleaned collisions."""

    def _fit(self, dataset: DataFrame) -> FeatureEncoderModel:
        model = FeatureEncoderModel()
        encoding = FeatureEncoding.fit(dataset.groupBy(*CATEGORICAL_FEATURES).count())
        model.set(model.layout, asdict(encoding))
        return model


def feature_pipeline(
    degree: int = DEGREE, estimator: Estimator | None = None
) -> Pipeline:
    """Build a pipeline: encoding, polynomial expansion to ``features``, optional ``estimator``."""
    stages = [
        FeatureEncoder(),
        VectorAssembler(inputCols=["inputs"], outputCol="sparse_inputs"),
        PolynomialExpansion(
            degree=degree, inputCol="sparse_inputs", outputCol="features"
        ),
    ]
    return Pipeline(stages=stages if estimator is None else [*stages, estimator])
