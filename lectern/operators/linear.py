"""Solver for large symmetric positive definite linear systems stored as DataFrames."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.operators.joins import lookup_join
from lectern.plans.lineage import checkpoint, scratch_tables
from lectern.plans.sizes import materialize_with_stats

_MAX_ITERATIONS = 1000
_VECTORS = ("diagonal", "solution", "residual", "direction")


def conjugate_gradients(
    matrix: DataFrame, rhs: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Solve ``A x = b`` by conjugate gradients and return the ``solution`` for each ``row``.

    ``matrix`` holds the non-zeros of ``A`` as ``row``, ``column`` and ``entry``; ``rhs`` holds
    ``b`` as ``row`` and ``rhs``. Uses a Jacobi (diagonal) preconditioner and stops once the
    residual is at most ``tolerance`` relative to the right-hand side. Each iteration scans the
    matrix once and writes one table of vectors.
    """
    residual, direction, matvec = map(F.col, ("residual", "direction", "image"))
    preconditioned = residual / F.col("diagonal")
    on_diagonal = F.col("row") == F.col("column")
    # Take each row's vector values from its diagonal entry to avoid joining them back.
    vector_aggs = [
        F.max(F.when(on_diagonal, F.col(name))).alias(name) for name in _VECTORS
    ]
    with scratch_tables(matrix.sparkSession) as store:
        matrix = store(matrix)
        initial = matrix.filter(on_diagonal).join(rhs.select("row", "rhs"), "row")
        initial = initial.selectExpr("row", "entry", "0D", "rhs", "rhs / entry").toDF(
            "row", *_VECTORS
        )
        state = materialize_with_stats(
            initial, store, norm=F.sum(residual * preconditioned)
        )
        norm = state.totals["norm"] or 0.0
        threshold = norm * tolerance**2
        for _ in range(_MAX_ITERATIONS):
            if norm <= threshold:
                return checkpoint(state.rows.select("row", "solution"))
            joined = lookup_join(matrix, state.renamed("column", *_VECTORS), ["column"])
            matvec_agg = F.sum(F.col("entry") * direction).alias("image")
            vectors = store(joined.groupBy("row").agg(*vector_aggs, matvec_agg))
            step_size = norm / vectors.agg(F.sum(direction * matvec)).first()[0]
            next_solution, next_residual = (
                F.col("solution") + step_size * direction,
                residual - step_size * matvec,
            )
            updated = vectors.withColumns(
                {"solution": next_solution, "residual": next_residual}
            )
            prev_norm, norm = (
                norm,
                updated.agg(F.sum(residual * preconditioned)).first()[0],
            )
            next_vectors = updated.withColumn(
                "direction", preconditioned + norm / prev_norm * direction
            )
            state = replace(state, rows=next_vectors.drop("image"))
    raise RuntimeError(
        f"The linear system was not solved within {_MAX_ITERATIONS} steps."
    )
