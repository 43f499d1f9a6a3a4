"""Compute photo embeddings with a pretrained network.

Decoding, resizing and inference run in the same task, so the large intermediate tensors are never
serialized to the JVM.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when
from pyspark.sql.types import ArrayType, DoubleType, StructType

from tablelearn.arrow import restore_nulls, split_batches, matrix_to_list_array
from tablelearn.networks.network import Network
from tablelearn.operators.images import PHOTO_SIDE, photo_to_tensor
from tablelearn.operators.scoring import broadcast_parameters
from tablelearn.session import parallelism

# Maximum size of a model file broadcast to the executors.
MAX_MODEL_BYTES = 256 << 20

# Number of inference calls per output batch returned to the JVM.
CALLS_PER_OUTPUT = 64

# Large enough to amortize model loading, and small enough to keep stragglers and retries cheap.
PHOTOS_PER_TASK = 2048

PredictFn = Callable[[np.ndarray], np.ndarray]


def repartition_photos(df: DataFrame, unique_col: str) -> DataFrame:
    """Repartition to at most about `PHOTOS_PER_TASK` photos per task, with equal tasks per core.

    Inference takes the same time for every photo, but Spark splits its input by bytes and files.
    Without repartitioning, a few straggler tasks would keep running while the other cores sit idle.
    """
    cores = parallelism(df.sparkSession)
    tasks_per_core = max(1, math.ceil(df.count() / (cores * PHOTOS_PER_TASK)))
    return df.repartition(cores * tasks_per_core, unique_col)


def embed_images(
    df: DataFrame,
    make_predict_fn: Callable[[], PredictFn],
    column: str = "content",
    side: int = PHOTO_SIDE,
    batch_size: int = 8,
) -> DataFrame:
    """Replace the photo column with an `embedding` column, which is null for unreadable photos.

    `make_predict_fn` is called once per task and may load a model from any framework. The function
    it returns maps (n, 3, side, side) tensors in [-1, 1] to n rows of outputs.
    """
    passthrough_schema = StructType(
        [field for field in df.schema if field.name != column]
    )

    def embed_batch(predict: PredictFn, photos: pa.Array) -> pa.Array:
        tensors = [photo_to_tensor(photo, side) for photo in photos.to_pylist()]
        valid_tensors = [tensor for tensor in tensors if tensor is not None]
        outputs = (
            predict(np.stack(valid_tensors)) if valid_tensors else np.empty((0, 1))
        )
        valid_mask = pa.array(
            [None if tensor is None else True for tensor in tensors], pa.bool_()
        )
        return restore_nulls(
            matrix_to_list_array(np.asarray(outputs, np.float64)), valid_mask
        )

    def embed_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        predict = make_predict_fn()
        for batch in split_batches(batches, CALLS_PER_OUTPUT * batch_size):
            embeddings = [
                embed_batch(predict, chunk[column])
                for chunk in split_batches([batch], batch_size)
            ]
            yield batch.append_column(
                "embedding", pa.concat_arrays(embeddings)
            ).drop_columns([column])

    return df.mapInArrow(
        embed_partition, passthrough_schema.add("embedding", ArrayType(DoubleType()))
    )


def network_predictor(spark: SparkSession, network: Network) -> Callable[[], PredictFn]:
    """Wrap a `Network` as a `make_predict_fn` for `embed_images`."""
    layers = network.layers
    broadcast_params = broadcast_parameters(spark, network)

    def predict(tensors: np.ndarray) -> np.ndarray:
        return Network(layers, broadcast_params.value).outputs(
            tensors.reshape(len(tensors), -1)
        )

    return lambda: predict


def read_model_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a model file into the DataFrame that `onnx_predictor` expects."""
    return spark.read.format("binaryFile").load(path)


def onnx_predictor(file: DataFrame) -> Callable[[], PredictFn]:
    """Wrap an ONNX model as a `make_predict_fn` for `embed_images`. Executors need `onnxruntime`.

    `file` must have one row, with the model bytes in `content`. The model must take a single
    float32 input, and its first output is used as the embedding.
    """
    rows = file.select(when(length("content") <= MAX_MODEL_BYTES, col("content"))).take(
        2
    )
    if len(rows) != 1 or rows[0][0] is None:
        raise ValueError(f"expected one model file of at most {MAX_MODEL_BYTES} bytes")
    broadcast_model = file.sparkSession.sparkContext.broadcast(rows[0][0])

    def make_predict_fn() -> PredictFn:
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = TaskContext.get().cpus()
        session = onnxruntime.InferenceSession(bytes(broadcast_model.value), options)
        [model_input] = session.get_inputs()

        def predict(tensors: np.ndarray) -> np.ndarray:
            outputs = session.run(None, {model_input.name: tensors.astype(np.float32)})
            return outputs[0].reshape(len(tensors), -1)

        return predict

    return make_predict_fn
