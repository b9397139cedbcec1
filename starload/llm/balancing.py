"""Distributed Newton solver for the convex dual of entropy balancing.

A cell is a distinct combination of groups, one from each column that has targets. Its `tilt` is the sum
of their Lagrange multipliers, and its sampling `rate` is `exp(tilt)`, capped at the maximum rate. Multipliers,
gradients and steps are columns of the groups table; only the aggregates that control the loops are collected.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from starload.sources.scratch import materialize, materialize_with_metric

# Maximum relative error between a group's total and its target.
_TOLERANCE = 1e-7
# A Newton step has converged once its squared residual falls to this fraction of its initial value.
_STEP_TOLERANCE = 1e-6
_MIN_CURVATURE = 1e-10
_MAX_ITERATIONS = 100


class InfeasibleTargetsError(ValueError):
    def __init__(self):
        super().__init__(
            "the targets cannot be met together with so few copies of a document"
        )


def solve_rates(
    cells: DataFrame, group_cols: Sequence[str], targets: DataFrame, max_rate: int
) -> DataFrame:
    """Add a sampling `rate` to each cell so that all `targets` are met.

    Each cell must have a positive `size` and a group in each of `group_cols`. `targets` must have a
    positive `target` for each `group`. Cells with a group that is not in `targets` are dropped.
    """
    gradient = F.zeroifnull("taken") - F.col("target")
    overshoot = F.greatest(F.col("least_tilt") - math.log(max_rate), F.lit(0.0))
    is_saturated = F.isnull("taken") | (overshoot > 0)
    convergence_counts = F.array(
        F.count_if(_exceeds_tolerance(gradient)),
        F.count_if(_exceeds_tolerance(gradient) & (gradient < 0) & is_saturated),
    )
    # The dual is flat beyond the rate cap, so move an overshooting group back to the boundary before stepping.
    update = F.when(gradient > 0, overshoot).otherwise(0.0) + F.least(
        F.greatest("step", F.lit(-1.0)), F.lit(1.0)
    )

    groups = targets.withColumn("tilt", F.lit(0.0))
    for _ in range(_MAX_ITERATIONS):
        cell_rates = _with_group_sum(cells, group_cols, groups, "tilt").withColumn(
            "rate", F.least(F.exp("tilt"), F.lit(float(max_rate)))
        )
        totals = _by_group(cell_rates, group_cols).agg(
            F.sum(_expected_word_count()).alias("taken"),
            F.min("tilt").alias("least_tilt"),
        )
        groups, (num_unmet, num_infeasible) = materialize_with_metric(
            groups.join(totals, "group", "left"), convergence_counts
        )
        if not num_unmet:
            return cell_rates.drop("tilt")
        if num_infeasible:
            break
        group_steps = _with_newton_step(
            groups.withColumn("residual", gradient), cell_rates, group_cols
        )
        groups = group_steps.select(
            "group", "target", (F.col("tilt") - update).alias("tilt")
        )
    raise InfeasibleTargetsError


def _with_newton_step(
    groups: DataFrame, cell_rates: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Add the Newton `step` that solves `Hessian * step = residual`.

    Each Hessian entry is the expected word count shared by two groups, so with one group column it is the diagonal
    `taken`. With several, conjugate gradient preconditioned by that diagonal avoids building the matrix.
    """
    residual, direction, hessian_product, diagonal = map(
        F.col, ("residual", "direction", "product", "taken")
    )
    if len(group_cols) == 1:
        return groups.withColumn("step", residual / diagonal)
    cell_rates, norms = materialize(cell_rates), []
    groups = groups.withColumns({"step": F.lit(0.0), "direction": F.lit(0.0)})
    while len(norms) < _MAX_ITERATIONS:
        norm, any_unmet = groups.agg(
            F.sum(residual * residual / diagonal), F.some(_exceeds_tolerance(residual))
        ).first()
        if norms and (not any_unmet or norm <= _STEP_TOLERANCE * norms[0]):
            break
        groups = groups.withColumn(
            "direction",
            residual / diagonal + (norm / norms[-1] if norms else 0) * direction,
        )
        cell_directions = _with_group_sum(cell_rates, group_cols, groups, "direction")
        group_products = _by_group(cell_directions, group_cols).agg(
            F.sum(_expected_word_count() * direction).alias("product")
        )
        groups, curvature = materialize_with_metric(
            groups.join(group_products, "group"), F.sum(direction * hessian_product)
        )
        # The dual is unbounded below along a direction that changes no rate, so the targets contradict each other.
        if curvature <= _MIN_CURVATURE * norm:
            raise InfeasibleTargetsError
        step_size = norm / curvature
        updates = {
            "step": F.col("step") + step_size * direction,
            "residual": residual - step_size * hessian_product,
        }
        groups = groups.withColumns(updates).drop("product")
        norms.append(norm)
    return groups


def _exceeds_tolerance(error: Column) -> Column:
    return F.abs(error) > _TOLERANCE * F.col("target")


def _expected_word_count() -> Column:
    return F.col("size") * F.col("rate")


def _with_group_sum(
    cells: DataFrame, group_cols: Sequence[str], groups: DataFrame, value_col: str
) -> DataFrame:
    """Sum `value_col` over each cell's groups and add the result to `cells` under the same name."""
    cells = cells.withColumn(value_col, F.lit(0.0))
    for group_col in group_cols:
        terms = groups.select(
            F.col("group").alias(group_col), F.col(value_col).alias("term")
        )
        cells = (
            cells.join(terms, group_col)
            .withColumn(value_col, F.col(value_col) + F.col("term"))
            .drop("term")
        )
    return cells


def _by_group(cells: DataFrame, group_cols: Sequence[str]) -> GroupedData:
    return cells.withColumn("group", F.explode(F.array(*group_cols))).groupBy("group")
