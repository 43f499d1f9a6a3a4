"""Column expressions that turn raw model scores into probabilities, predictions and losses."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    exp,
    lit,
    log,
    transform,
    when,
    zip_with,
)

from tablelearn.functions.columns import (
    ColumnOrName,
    array_literal,
    as_column,
    bind_once,
    require_length,
)

# Probabilities are clipped to this minimum before taking the log, as in MLlib's evaluator.
MIN_PROBABILITY = 1e-15


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def dense(
    features: ColumnOrName,
    weights: Sequence[Sequence[float]],
    bias: Sequence[float],
    activation: str = "linear",
) -> Column:
    """Apply a fully connected layer, given one row of weights per output unit.

    The weights are embedded in the query plan, which suits narrow layers. For wide layers,
    `operators.scoring.network_outputs` is much faster.
    """
    if activation not in ("linear", "relu"):
        raise ValueError(f"unknown activation {activation!r}")
    weight_rows = array_literal(
        [[float(weight) for weight in row] for row in weights], "array<double>"
    )
    biases = array_literal([float(value) for value in bias], "double")

    def apply_layer(inputs: Column) -> Column:
        def compute_unit(unit_weights: Column, unit_bias: Column) -> Column:
            value = unit_bias + _array_sum(
                zip_with(unit_weights, inputs, lambda weight, x: weight * x)
            )
            if activation == "linear":
                return value
            return bind_once(value, lambda x: when(x < 0, 0.0).otherwise(x))

        return when(inputs.isNotNull(), zip_with(weight_rows, biases, compute_unit))

    n_features = len(weights[0])
    return bind_once(
        require_length(features, n_features, f"the layer takes {n_features} features"),
        apply_layer,
    )


def argmax(scores: ColumnOrName) -> Column:
    """Return the zero-based index of the highest score; ties go to the lowest index."""
    return (array_position(scores, array_max(scores)) - 1).cast("int")


def softmax(logits: ColumnOrName) -> Column:
    """Compute class probabilities in double precision, numerically stable for large logits."""
    exps = bind_once(
        array_max(logits).cast("double"),
        lambda max_logit: transform(logits, lambda logit: exp(logit - max_logit)),
    )
    return bind_once(
        exps,
        lambda e: bind_once(
            _array_sum(e), lambda total: transform(e, lambda x: x / total)
        ),
    )


def _softmax_denominator(logits: Column, classes: int | None) -> Column:
    """Sum `exp(logit - max_logit)`, unrolled to avoid a lambda when `classes` is known."""
    max_logit = array_max(logits).cast("double")
    if classes is not None:
        return reduce(add, (exp(logits[i] - max_logit) for i in range(classes)))
    return bind_once(
        max_logit,
        lambda m: aggregate(logits, lit(0.0), lambda acc, x: acc + exp(x - m)),
    )


def confidence(logits: ColumnOrName) -> Column:
    """Return the softmax probability of the predicted class."""
    return 1 / _softmax_denominator(as_column(logits), None)


def logit_margin(logits: ColumnOrName, label: ColumnOrName) -> Column:
    """Return the maximum logit minus the label's logit."""
    return array_max(logits).cast("double") - as_column(logits)[as_column(label)]


def logit_loss(
    logits: ColumnOrName, label: ColumnOrName, classes: int | None = None
) -> Column:
    """Compute the unclipped softmax cross-entropy, numerically stable for large logits.

    Passing the number of `classes` keeps the expression inside whole-stage code generation.
    """
    return log(_softmax_denominator(as_column(logits), classes)) + logit_margin(
        logits, label
    )


def clip_log_loss(loss: ColumnOrName) -> Column:
    """Cap a log loss, equivalent to clipping its probability at `MIN_PROBABILITY`."""
    max_loss = -math.log(MIN_PROBABILITY)
    return when(as_column(loss) > max_loss, max_loss).otherwise(as_column(loss))


def _negative_log_prob(probability: Column) -> Column:
    return -log(
        when(probability < MIN_PROBABILITY, MIN_PROBABILITY).otherwise(probability)
    )


def probability_loss(probabilities: ColumnOrName, label: ColumnOrName) -> Column:
    """Compute the label's negative log-likelihood, clipping its probability at `MIN_PROBABILITY`."""
    return _negative_log_prob(as_column(probabilities)[as_column(label)])


def one_hot_loss(
    scores: ColumnOrName, targets: ColumnOrName, from_logits: bool
) -> Column:
    """Compute cross-entropy against one-hot or soft targets, from logits or probabilities."""
    scores = as_column(scores)
    if not from_logits:
        return _array_sum(
            zip_with(targets, scores, lambda target, p: target * _negative_log_prob(p))
        )
    max_logit = array_max(scores).cast("double")
    log_denominator = log(_softmax_denominator(scores, None))
    return bind_once(
        array(max_logit, log_denominator),
        lambda pair: _array_sum(
            zip_with(targets, scores, lambda t, x: t * (pair[0] - x + pair[1]))
        ),
    )
