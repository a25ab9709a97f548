"""Matrix-free solver for linear systems whose matrix is too large to materialise."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staymill.operators.merging import sum_counts_by_key
from staymill.sources.scratch import materialise

MAX_ITERATIONS = 1000


def conjugate_gradient(
    equations_df: DataFrame,
    key: str,
    multiply_off_diagonal: Callable[[DataFrame], DataFrame],
    tolerance: float,
) -> DataFrame:
    """Solve A x = b for a symmetric, strictly diagonally dominant A, returning `key` and `solution`.

    `equations_df` has one row per unknown: its `key`, the `target` b, the `diagonal` of A, and the
    row's diagonal dominance `margin`. `multiply_off_diagonal` takes a vector as `key` and `value` and
    returns rows of `key` and `product` that sum to the vector times the off-diagonal part of A.

    The error in each unknown is bounded by max(|residual| / margin), so the result is within
    `tolerance`. Vectors stay distributed. Uses the recurrences of Chronopoulos and Gear (1989),
    which need one matrix-vector product and one global reduction per iteration.
    """
    residual = F.col("residual")
    value = F.col("value")
    product = F.col("product")
    state_df = equations_df.select(
        key,
        "diagonal",
        "margin",
        F.col("target").alias("residual"),
        *(
            F.lit(0.0).alias(name)
            for name in ("solution", "direction", "direction_product")
        ),
    )
    previous_norm = step_size = None
    for _ in range(MAX_ITERATIONS):
        state_df = state_df.withColumns(
            {"value": residual / F.col("diagonal"), "product": residual}
        )
        state_df = materialise(
            sum_counts_by_key(
                [key], state_df, multiply_off_diagonal(state_df.select(key, "value"))
            )
        )
        error_bound, norm, curvature = state_df.agg(
            F.max(F.abs(residual) / F.col("margin")),
            F.sum(residual * value),
            F.sum(product * value),
        ).first()
        if error_bound is None or error_bound <= tolerance:
            return state_df.select(key, "solution")

        beta = 0.0
        if previous_norm is not None:
            beta = norm / previous_norm
            curvature -= beta * norm / step_size
        previous_norm, step_size = norm, norm / curvature
        direction = value + beta * F.col("direction")
        direction_product = product + beta * F.col("direction_product")
        state_df = state_df.withColumns(
            {
                "direction": direction,
                "direction_product": direction_product,
                "solution": F.col("solution") + step_size * direction,
                "residual": residual - step_size * direction_product,
            }
        )
    raise RuntimeError(
        f"no solution within {tolerance} after {MAX_ITERATIONS} iterations"
    )
