"""Modularity of one community assignment, and of every cut along an edge removal order.

With m edges in the original graph, there are two formulas:

``standard``
    The sum over communities of ``e / m - (D / 2m) ** 2``, where e is the community's internal edge
    count and D is its total degree, both in the original graph (Newman and Girvan, 2004).
``residual``
    The sum over pairs i < j within a community of ``(A - d_i * d_j / 2m) / 2m``, where A indicates
    whether they are adjacent in the original graph and d is the degree remaining after the cut.

Both are an integer over a fixed denominator, so cuts are compared exactly.
"""

from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cotaste.operators.graph.components import Graph
from cotaste.operators.graph.edges import vertex_degrees
from cotaste.operators.graph.sweep import compute_removal_deltas
from cotaste.plans.scratch import store
from cotaste.plans.skew import lookup_join

# Each formula's denominator, in units of m squared.
DENOMINATORS = {"residual": 8, "standard": 4}
# Maximum number of strides (ranges of consecutive steps). Only their totals are collected to the driver.
N_STRIDES = 1024


def validate_formula(formula: str) -> None:
    """Raise ``ValueError`` if ``formula`` is not a supported modularity formula."""
    if formula not in DENOMINATORS:
        raise ValueError(
            f"formula must be one of {sorted(DENOMINATORS)}, not {formula!r}"
        )


def modularity(
    edges: DataFrame, members: DataFrame, remaining_edges: DataFrame | None = None
) -> DataFrame:
    """Return one row with the ``residual_modularity`` and ``standard_modularity`` of a community assignment.

    ``members`` has ``vertex, community``; ``remaining_edges`` are the edges left after the cut, by
    default all of them. The sums over vertex pairs are computed in closed form.
    """
    endpoint_lookups = {
        end: members.selectExpr(f"vertex AS {end}", f"community AS of_{end}")
        for end in ("src", "dst")
    }
    internal_edge_count = lookup_join(edges, endpoint_lookups).selectExpr(
        "count_if(of_src = of_dst)"
    )
    residual_degrees = vertex_degrees(
        edges if remaining_edges is None else remaining_edges
    ).toDF("vertex", "d")
    return (
        members.select("vertex", "community")
        .join(vertex_degrees(edges), "vertex")
        .join(residual_degrees, "vertex", "left")
        .groupBy("community")
        .agg(
            F.expr("sum(degree) AS total"),
            F.expr("pow(sum(d), 2) - sum(pow(d, 2)) AS products"),
        )
        .selectExpr(
            "sum(total) / 2 AS m",
            "sum(pow(total, 2)) AS squares",
            "coalesce(sum(products), 0) AS products",
        )
        .withColumn("inside", internal_edge_count.scalar())
        .selectExpr(
            "(4 * m * inside - products) / (8 * m * m) AS residual_modularity",
            "(4 * m * inside - squares) / (4 * m * m) AS standard_modularity",
        )
    )


@dataclass(frozen=True)
class Cut:
    """The removal of the first ``n_removed`` edges, and the resulting modularity."""

    n_removed: int
    score: float | None


class CutScores:
    """The modularity after every step of a removal order, computed as running totals of exact deltas.

    With ``keep_steps=False``, only per-stride totals are kept. This suits a search with a tolerance,
    which rarely needs per-step scores and recomputes them only for its candidate strides.
    """

    _TOTALS = ("n_components", *DENOMINATORS)

    def __init__(self, graph: Graph, ranked_edges: DataFrame, keep_steps: bool = True):
        self._n_edges = graph.n_edges
        self._stride_steps = graph.n_edges // N_STRIDES + 1
        self._graph, self._ranked = graph, ranked_edges
        self._kept = store(self._replay()) if keep_steps else None
        sum_exprs = [
            f"sum({name}) AS {name}" for name in (*self._TOTALS, "vertex_squares")
        ]
        gain_exprs = [
            f"sum(greatest({name}, 0)) AS {name}_rise" for name in DENOMINATORS
        ]
        self._strides = sorted(
            self._changes()
            .groupBy("stride")
            .agg(*map(F.expr, sum_exprs + gain_exprs))
            .collect()
        )
        # Every vertex is isolated after the last step, which fixes the final value of all three totals.
        final_totals = {
            "n_components": graph.n_vertices,
            "residual": 0,
            "standard": -sum(self._per_stride("vertex_squares")),
        }
        self._at_borders = {}
        for name, value in final_totals.items():
            deltas = self._per_stride(name)
            self._at_borders[name] = list(
                accumulate(deltas, initial=value - sum(deltas))
            )

    def _replay(self, strides: list[int] | None = None) -> DataFrame:
        stride_expr = f"(step - 1) DIV {self._stride_steps}"
        internal_loss_expr = f"{4 * self._n_edges} * inside"
        stride_filter = (
            f"{stride_expr} IN ({', '.join(map(str, strides))})" if strides else None
        )
        return compute_removal_deltas(
            self._graph, self._ranked, stride_filter
        ).selectExpr(
            "step",
            f"{stride_expr} AS stride",
            "vertex_squares",
            "splits AS n_components",
            f"left_squares - vertex_squares - {internal_loss_expr} AS residual",
            f"total_squares - {internal_loss_expr} AS standard",
        )

    def _changes(self, strides: list[int] | None = None) -> DataFrame:
        """Return the per-step deltas for at least the given strides, or for all strides by default."""
        return self._replay(strides) if self._kept is None else self._kept

    def _per_stride(self, name: str) -> list[int]:
        return [int(stride[name]) for stride in self._strides]

    def _denominator(self, formula: str) -> int:
        return DENOMINATORS[formula] * self._n_edges**2

    def _totals_within(self, strides: list[int]) -> DataFrame:
        """Return the running totals after every step of the given strides."""
        offsets = {
            f"{name}_before": pa.array(
                [values[i] for i in strides], pa.decimal128(38, 0)
            )
            for name, values in self._at_borders.items()
        }
        offsets = pa.table({"stride": pa.array(strides, pa.int64()), **offsets})
        running_total_exprs = (
            f"{name}_before + sum({name}) OVER (PARTITION BY stride ORDER BY step) AS {name}"
            for name in self._TOTALS
        )
        offsets_df = F.broadcast(self._ranked.sparkSession.createDataFrame(offsets))
        return (
            self._changes(strides)
            .join(offsets_df, "stride")
            .selectExpr("step", *running_total_exprs)
        )

    def by_cut(self) -> DataFrame:
        """Return ``step, n_components, residual_modularity, standard_modularity`` for all steps."""
        score_exprs = (
            f"try_divide(double({name}), {self._denominator(name)}d) AS {name}_modularity"
            for name in DENOMINATORS
        )
        totals = self._totals_within(list(range(len(self._strides))))
        return totals.selectExpr(
            "step", "bigint(n_components) AS n_components", *score_exprs
        )

    def best(self, formula: str = "residual", tolerance: float = 0.0) -> Cut:
        """Find the first cut with the highest score, or any cut within ``tolerance`` of that score.

        Stride boundaries are scored first. A stride is then a candidate for per-step scoring if its
        starting score plus all its positive deltas reaches the best boundary score plus the tolerance.
        """
        validate_formula(formula)
        if not self._strides:
            return Cut(0, None)
        boundary_scores = self._at_borders[formula]
        max_gains = self._per_stride(f"{formula}_rise")
        best_boundary_score = max(boundary_scores[1:])
        threshold = best_boundary_score + int(tolerance * self._denominator(formula))
        candidate_strides = [
            i
            for i, gain in enumerate(max_gains)
            if boundary_scores[i] + gain >= threshold
        ]
        best_stride = boundary_scores.index(best_boundary_score, 1) - 1
        if not candidate_strides:
            last_step = min((best_stride + 1) * self._stride_steps, self._n_edges)
            return Cut(last_step, best_boundary_score / self._denominator(formula))
        candidate_strides = sorted({*candidate_strides, best_stride})
        best_row = (
            self._totals_within(candidate_strides).sort(F.desc(formula), "step").first()
        )
        return Cut(best_row.step, int(best_row[formula]) / self._denominator(formula))
