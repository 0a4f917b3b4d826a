"""Per-row loss functions. Wrap them in ``avg`` for the mean loss of a table or group."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, exp, expm1, get, lit, log, when

from tabloom.functions.columns import ColumnLike, as_column
from tabloom.functions.numeric import sum_columns, softplus

# Caps the loss when the predicted probability of the true class is at or near 0.
MAX_PROBABILITY_LOSS = 100.0


def log_loss(
    label: ColumnLike,
    score: ColumnLike,
    positive_weight: float = 1.0,
    logits: bool = True,
) -> Column:
    """Compute binary cross-entropy, weighting class 1 by `positive_weight`.

    The score is log-odds, or a probability if `logits` is false.
    """
    y_true = as_column(label)
    y_score = as_column(score)
    if logits:
        pos_loss = softplus(-y_score)
        neg_loss = softplus(y_score)
    else:
        pos_loss = _clipped_negative_log(y_score)
        neg_loss = _clipped_negative_log(1 - y_score)
    return when(y_true == 1, positive_weight * pos_loss).when(y_true == 0, neg_loss)


def focal_loss(
    label: ColumnLike,
    score: ColumnLike,
    alpha: float = 1.0,
    gamma: float = 2.0,
    logits: bool = True,
) -> Column:
    """Compute focal loss, which down-weights easy examples. `alpha` scales both classes equally."""
    loss = log_loss(label, score, logits=logits)
    return alpha * F.pow(-expm1(-loss), gamma) * loss


def cross_entropy(
    label: ColumnLike, logits: ColumnLike, n_classes: int, smoothing: float = 0.0
) -> Column:
    """Compute softmax cross-entropy from an array of class logits.

    `smoothing` is the label smoothing factor: the target mass spread uniformly over all classes.
    """
    scores = as_column(logits)
    max_score = array_max(scores)
    shifted = [scores[i] - max_score for i in range(n_classes)]
    logsumexp = log(sum_columns([exp(score) for score in shifted]))
    true_shifted = get(scores, as_column(label)) - max_score
    return (
        logsumexp
        - (1 - smoothing) * true_shifted
        - smoothing * sum_columns(shifted) / n_classes
    )


def _clipped_negative_log(probability: Column) -> Column:
    too_small = probability < exp(lit(-MAX_PROBABILITY_LOSS))
    return when(too_small, MAX_PROBABILITY_LOSS).otherwise(-log(probability))
