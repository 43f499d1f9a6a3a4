"""Feature transforms as `pyspark.ml` stages, so that they are fitted and saved with a model."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from tablelearn.functions.arrays import (
    from_one_hot,
    columns_to_array,
    rescale,
    to_vector,
)
from tablelearn.operators.features import assemble_features


class _Stage(Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class ArrayAssembler(_Stage, HasInputCols):
    """Assembles scalar columns into an array, which networks read without a vector conversion."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return assemble_features(dataset, self.getInputCols(), self.getOutputCol())


class DenseVectorAssembler(_Stage, HasInputCols):
    """Assembles scalar columns into an MLlib vector.

    With hundreds of columns this runs, saves and loads much faster than MLlib's `VectorAssembler`.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(
            self.getOutputCol(), to_vector(columns_to_array(self.getInputCols()))
        )


class PixelScaler(_Stage, HasInputCol):
    """Rescales an array of 0..255 pixel values to features in [0, 1].

    Binary columns pass through unchanged, since networks scale those in their first layer.
    """

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_col = self.getInputCol()
        is_binary = isinstance(dataset.schema[input_col].dataType, BinaryType)
        return dataset.withColumn(
            self.getOutputCol(), dataset[input_col] if is_binary else rescale(input_col)
        )


class OneHotLabel(_Stage, HasInputCols):
    """Converts one-hot label columns to a class index. Does nothing if none of them are present."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_cols = self.getInputCols()
        if set(input_cols).isdisjoint(dataset.columns):
            return dataset
        return dataset.withColumn(
            self.getOutputCol(), from_one_hot(columns_to_array(input_cols))
        )


def fit_stages(
    df: DataFrame, stages: Sequence[Estimator | Transformer]
) -> PipelineModel:
    """Fit feature stages and an estimator in sequence, returning a single pipeline model."""
    return Pipeline(stages=list(stages)).fit(df)
