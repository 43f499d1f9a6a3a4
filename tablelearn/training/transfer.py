"""Transfer learning: train a new linear classification head on top of a pretrained network."""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablelearn.networks.network import (
    Network,
    build_dense_network,
    build_patch_backbone,
)
from tablelearn.operators.batches import with_batch_weights
from tablelearn.operators.features import LabelIndex
from tablelearn.operators.scoring import score_network
from tablelearn.sources.models import load_labels, load_weights
from tablelearn.training.examples import FeatureExpansion
from tablelearn.training.recipes import (
    NETWORK_PRESETS,
    EpochResult,
    TrainingConfig,
    train_network,
    train_with_validation,
)


class ClassifierHead(NamedTuple):
    """A linear layer over embeddings, and the index that maps its outputs to labels."""

    network: Network
    classes: LabelIndex

    def predict(self, examples: DataFrame) -> DataFrame:
        """Add a `prediction` column with the highest-scoring label. Ties go to the lowest label."""
        scored_df = score_network(self.network, examples).drop("logits")
        return scored_df.withColumn("prediction", self.classes.label_at("prediction"))


def _numbered(examples: DataFrame, classes: LabelIndex) -> DataFrame:
    return examples.select("id", "features", classes.index_of("label").alias("label"))


def fit_head(
    examples: DataFrame,
    embedding_dim: int,
    classes: LabelIndex | None = None,
    recipe: TrainingConfig = NETWORK_PRESETS["transfer_head"],
) -> ClassifierHead:
    """Train a new head on embeddings of length `embedding_dim` from a frozen backbone.

    Labels may be any integers or strings. Pass `classes` if some do not appear in the examples.
    """
    classes = LabelIndex(examples) if classes is None else classes
    initial_head = recipe.new_network(embedding_dim, max(1, len(classes)))
    return ClassifierHead(
        train_network(initial_head, _numbered(examples, classes), recipe), classes
    )


def fine_tune(
    backbone: Network,
    train_df: DataFrame,
    validation_df: DataFrame,
    classes: LabelIndex,
    recipe: TrainingConfig = NETWORK_PRESETS["transfer_full"],
    expansion: FeatureExpansion | None = None,
) -> Iterator[EpochResult]:
    """Fine-tune all backbone layers with a new head, on photos prepared by `to_image_bytes`.

    Training and validation losses are both means of batch means. Photos stored in `compact` form
    require an `expansion` that resizes them to full size.
    """
    head = recipe.new_network(backbone.n_outputs, max(1, len(classes)))
    network = backbone.then(head).on_pixels(-1.0, 1.0)
    weighted_validation_df = with_batch_weights(
        _numbered(validation_df, classes), recipe.batch_size
    )
    return train_with_validation(
        network, _numbered(train_df, classes), weighted_validation_df, recipe, expansion
    )


def load_fine_tuned(
    spark: SparkSession, folder: str, image_size: int
) -> tuple[Network, list[int | str]]:
    """Load a saved backbone with its head, and the labels or class names of the head's outputs."""
    *backbone_layers, head = load_weights(spark, folder)
    network = build_patch_backbone(
        build_dense_network(backbone_layers), image_size
    ).then(build_dense_network([head]))
    return network, load_labels(spark, folder)
