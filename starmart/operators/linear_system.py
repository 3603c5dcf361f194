"""Solver for large sparse linear systems stored as DataFrames."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmart.storage.scratch import materialize_with_metrics

_STATE_COLUMNS = ("diagonal", "x", "residual", "direction", "direction_image")


def solve(
    equations: DataFrame,
    off_diagonal: DataFrame,
    has_converged: Callable[[float, float], bool],
    max_iterations: int = 1_000,
) -> DataFrame:
    """Solve a symmetric positive definite system and return ``x`` for each ``node``.

    ``equations`` holds each node's ``diagonal`` entry, initial guess ``x`` and initial
    ``residual``. ``off_diagonal`` holds the other entries as (source, target, weight), in both
    directions. ``has_converged`` is the stopping criterion; it receives the maximum absolute
    residual and the minimum absolute ``x``.

    Uses the Chronopoulos and Gear (1989) variant of conjugate gradients with Jacobi (diagonal)
    preconditioning, which needs one pass over the off-diagonal entries per iteration.
    """
    sum_exprs = [expr(f"sum({name}) AS {name}") for name in (*_STATE_COLUMNS, "image")]
    metric_exprs = [
        expr("sum(residual * residual / diagonal) AS norm"),
        expr("sum(image * residual / diagonal) AS curvature"),
        expr("max(abs(residual)) AS largest_residual"),
        expr("min(abs(x)) AS smallest_x"),
    ]
    state = equations.selectExpr("*", "0D AS direction", "0D AS direction_image")
    prev_norm, alpha = float("inf"), 1.0
    for _ in range(max_iterations):
        # image = matrix * preconditioned residual, summed from diagonal and off-diagonal terms.
        preconditioned = state.selectExpr(
            "node AS source", "residual / diagonal AS scaled"
        )
        off_diag_terms = off_diagonal.join(preconditioned, "source").selectExpr(
            "target AS node", "weight * scaled AS image"
        )
        diag_terms = state.selectExpr("node", *_STATE_COLUMNS, "residual AS image")
        summed = (
            diag_terms.unionByName(off_diag_terms, allowMissingColumns=True)
            .groupBy("node")
            .agg(*sum_exprs)
        )
        state, metrics = materialize_with_metrics(summed, *metric_exprs)

        norm = metrics["norm"]
        if not norm or has_converged(
            metrics["largest_residual"], metrics["smallest_x"]
        ):
            return state.select("node", "x")
        beta = norm / prev_norm
        alpha = norm / (metrics["curvature"] - beta * norm / alpha)
        prev_norm = norm
        state = _conjugate_gradient_step(state, beta, alpha)
    raise RuntimeError(f"no solution within {max_iterations} iterations")


def _conjugate_gradient_step(state: DataFrame, beta: float, alpha: float) -> DataFrame:
    """Update the search direction using ``beta``, then take a step of size ``alpha`` along it."""
    updated = state.withColumns(
        {
            "direction": expr(f"residual / diagonal + {beta}D * direction"),
            "direction_image": expr(f"image + {beta}D * direction_image"),
        }
    )
    return updated.withColumns(
        {
            "x": expr(f"x + {alpha}D * direction"),
            "residual": expr(f"residual - {alpha}D * direction_image"),
        }
    )
