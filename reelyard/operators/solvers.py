"""Solves large symmetric, positive definite linear systems.

`unknowns` has one row for each unknown x[i], identified by `key`, with the `diagonal` and `target`
of the equation

    diagonal[i] * x[i] - sum over j of coupling[i, j] * x[j] = target[i]
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelyard.storage.scratch import store


class ConvergenceStats(NamedTuple):
    """Convergence metrics for one solver iteration."""

    largest_residual: float
    largest_residual_per_diagonal: float
    smallest_value: float


def solve_conjugate_gradient(
    unknowns: DataFrame,
    key: str,
    coupling_matvec: Callable[[DataFrame], DataFrame],
    has_converged: Callable[[ConvergenceStats], bool],
    max_steps: int = 1000,
) -> DataFrame:
    """Solve a system of any size by preconditioned conjugate gradients, adding a `value` column.

    The solver is matrix-free: `coupling_matvec` takes a `value` for every key and returns the
    product of the coupling matrix and that vector as `pull`, also for every key. With the
    Chronopoulos-Gear variant, each iteration needs one matrix-vector product and one set of
    aggregates, which are collected as observed metrics while the iteration is materialized.
    """
    value = F.col("value")
    residual = F.col("residual")
    direction = F.col("direction")
    scaled_residual = residual / F.col("diagonal")
    metrics = {
        "energy": F.sum(residual * scaled_residual),
        "curvature": F.sum(F.col("image") * scaled_residual),
        "largest_residual": F.max(F.abs(residual)),
        "largest_residual_per_diagonal": F.max(F.abs(scaled_residual)),
        "smallest_value": F.min(value),
    }
    zeros = dict.fromkeys(["value", "direction", "direction_image"], F.lit(0.0))
    df = unknowns.withColumns({"residual": F.col("target").cast("double"), **zeros})
    state = None
    prev_energy = float("inf")
    step_size = 1.0
    for _ in range(max_steps):
        with_product = df.join(
            coupling_matvec(df.select(key, scaled_residual.alias("value"))), key
        )
        prev_state = state
        state = store(
            with_product.withColumn("image", residual - F.col("pull")).drop("pull"),
            **metrics,
        )
        if prev_state:
            prev_state.discard()
        energy = state.figures["energy"]
        curvature = state.figures["curvature"]
        if not energy or has_converged(
            ConvergenceStats(*map(state.figures.get, ConvergenceStats._fields))
        ):
            return state.rows.select(*unknowns.columns, value)
        momentum = energy / prev_energy
        step_size = energy / (curvature - momentum * energy / step_size)
        prev_energy = energy
        next_direction = scaled_residual + momentum * direction
        next_direction_image = F.col("image") + momentum * F.col("direction_image")
        df = state.rows.withColumns(
            {
                "direction": next_direction,
                "direction_image": next_direction_image,
                "value": value + step_size * next_direction,
                "residual": residual - step_size * next_direction_image,
            }
        )
    raise RuntimeError(f"the system was not solved within {max_steps} steps")
