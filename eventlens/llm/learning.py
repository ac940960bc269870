"""Shared classifier utilities: training data sampling, the logistic function and optimisers."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eventlens.llm.corpus import uniform

_FAINT = 0.003


def bounded_sample(df: DataFrame, key: str, size: int) -> DataFrame:
    """Sample the `size` rows with the lowest `draw`, a new column derived only from the unique `key`."""
    with_draw = df.withColumn("draw", uniform(col(key)))
    # Pre-filter so that the single top-k task does not receive `size` rows from every partition.
    return (
        with_draw.filter(col("draw") * df.count() <= 2 * size + 100)
        .orderBy("draw")
        .limit(size)
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize_adam(
    grad_fn: Callable[[np.ndarray], np.ndarray], x0: np.ndarray, n_steps: int, lr: float
) -> np.ndarray:
    """Minimise with Adam (Kingma and Ba, 2015), decaying the learning rate linearly from `lr` to zero."""
    params = x0.copy()
    first_moment = np.zeros_like(x0)
    second_moment = np.zeros_like(x0)
    for step in range(1, n_steps + 1):
        grad = grad_fn(params)
        first_moment += 0.1 * (grad - first_moment)
        second_moment += 0.01 * (grad * grad - second_moment)
        step_size = (
            lr * (1 - step / n_steps) * (1 - 0.99**step) ** 0.5 / (1 - 0.9**step)
        )
        params -= step_size * first_moment / (np.sqrt(second_moment) + 1e-9)
    return params


def minimize_sparse_rmsprop(
    grad_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
    params: np.ndarray,
    n_steps: int,
    lr: float,
) -> None:
    """Update `params` in place with sparse RMSProp. `grad_fn` returns distinct row indices and their gradients.

    Each row's updates are scaled by its own recent gradients, so rare terms learn as fast as common ones. Gradients
    that are small relative to `_FAINT` are damped, because full steps for every weak input would overfit.
    """
    second_moments = np.zeros_like(params)
    update_counts = np.zeros(len(params), np.float32)
    for step in range(n_steps):
        rows, grads = grad_fn(params)
        update_counts[rows] += 1
        row_moments = second_moments.take(rows, axis=0)
        row_moments += (grads * grads - row_moments) * np.maximum(
            0.01, 1 / update_counts[rows, None]
        )
        second_moments[rows] = row_moments
        params[rows] = params.take(rows, axis=0) - lr * (1 - step / n_steps) * grads / (
            np.sqrt(row_moments) + _FAINT
        )
