"""Power iteration shared by all PageRank variants.

Several rank vectors can be computed over one graph at once. Each is a column of the vertex state,
so they share every join and the single shuffle per iteration. The dangling mass is aggregated
while the state is checkpointed, so each iteration is one Spark job. A large graph that is ranked
for a fixed number of iterations stores its edges and ranks in array blocks instead.

Rank vectors that differ only in their teleport probability share one message. Their deltas in
step k are identical up to a factor of (1 - alpha) ** k (Boldi, Santini and Vigna, "PageRank as
a Function of the Damping Factor", 2005).
"""

import itertools
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any, NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.functions.numeric import (
    DEFAULT_ALPHA,
    compute_damped_rank,
    non_inlined_literal,
)
from linkrank.operators.graph import drop_null_edges
from linkrank.plans.blocks import (
    BLOCK_ROW_WEIGHT,
    BlockedGraph,
    InitFn,
    BlockState,
    UpdateFn,
)
from linkrank.plans.checkpoints import checkpoint_and_measure
from linkrank.plans.loop import Loop, PartitionedEdges, aggregate_messages
from linkrank.plans.packed import PACKED_ROW_WEIGHT, PackedEdges, should_pack_edges
from linkrank.plans.skew import HotKeys, lookup

log = logging.getLogger(__name__)

DEFAULT_ITERATIONS = 10

LEADER_RANK_THRESHOLD = 20
"""A vertex counts as a leader if its rank is at least this multiple of the average rank."""

# With fewer iterations, the cost of building the blocks outweighs the speedup.
_MIN_ITERATIONS_FOR_BLOCKS = 4


def validate_alpha(alpha: float) -> None:
    """Reject a teleport probability outside 0 to 1."""
    if not 0.0 <= alpha <= 1.0:
        raise ValueError(
            f"the teleport probability must lie between 0 and 1, not {alpha}"
        )


def validate_iterations(iterations: int) -> None:
    """Raise ``ValueError`` if the number of iterations is negative."""
    if iterations < 0:
        raise ValueError(
            f"the number of iterations must not be negative, but is {iterations}"
        )


def validate_contribution(contribution: str) -> None:
    """Raise ``ValueError`` if the contribution mode is not ``split`` or ``copy``."""
    if contribution not in ("split", "copy"):
        raise ValueError(
            f"contribution must be 'split' or 'copy', not {contribution!r}"
        )


@dataclass(frozen=True)
class RankVectorSpec:
    """Configuration for one rank vector.

    Attributes:
        column: The output column.
        alpha: The teleport probability.
        start: A vertex column of initial ranks. Defaults to the teleport distribution.
        home: A boolean vertex column. Only these vertices count towards N and receive teleports
            and dangling mass. Defaults to all vertices.
        credited: A boolean vertex column. Teleports to other vertices are discarded.
        weight: An edge column of weights, null where an edge is absent. Weights default to 1.
    """

    column: str = "rank"
    alpha: float = DEFAULT_ALPHA
    start: str | None = None
    home: str | None = None
    credited: str | None = None
    weight: str | None = None

    def __post_init__(self) -> None:
        validate_alpha(self.alpha)


@dataclass(frozen=True)
class PropagationRules:
    """Rank propagation settings shared by all rank vectors.

    Attributes:
        contribution: ``split`` divides a rank among the out-edges. ``copy`` sends the full rank
            along each.
        dangling: A boolean vertex column that marks dangling vertices, overriding the default
            test of having no out-edges.
        num_vertices: Overrides the vertex count N.
        sink_id: An id that is not among the vertices. Rank sent to it becomes dangling mass.
        within: A vertex column that groups the vertices into independent subgraphs, each with its
            own N and dangling mass.
    """

    contribution: str = "split"
    dangling: str | None = None
    num_vertices: int | None = None
    sink_id: int | None = None
    within: str | None = None

    def __post_init__(self) -> None:
        validate_contribution(self.contribution)
        if self.num_vertices is not None and self.num_vertices < 1:
            raise ValueError(
                f"num_vertices must be at least 1, not {self.num_vertices}"
            )


class IterationReport(NamedTuple):
    """Convergence metrics of one iteration for the first rank vector.

    Attributes:
        dangling_mass: The redistributed mass, computed from the previous ranks.
        total_rank: The sum of the updated ranks.
        movement: The sum of the absolute rank changes (L1 norm).
        drift: The maximum change relative to the vertex's rank or the leader rank threshold,
            whichever is larger.
    """

    iteration: int
    dangling_mass: float
    total_rank: float
    movement: float
    drift: float


class PageRankResult(NamedTuple):
    """The vertices with one added column per rank vector, and a report for each iteration."""

    ranks: DataFrame
    history: list[IterationReport]


def run_power_iteration(
    edges: DataFrame,
    vertices: DataFrame,
    specs: Sequence[RankVectorSpec] = (RankVectorSpec(),),
    rules: PropagationRules = PropagationRules(),
    *,
    iterations: int | None = DEFAULT_ITERATIONS,
    until: Callable[[IterationReport], bool] | None = None,
    completed: int = 0,
    after_iteration: Callable[[int, DataFrame], None] | None = None,
) -> PageRankResult:
    """Run the power iteration for the given rank vectors.

    Duplicate edges and self-loops are counted. Rank sent to unknown vertices is lost.

    Args:
        iterations: The number of the last iteration, or ``None`` to rely on ``until`` alone.
        until: Stop after the first iteration whose report satisfies this predicate.
        completed: The number of iterations already applied to the initial ranks.
        after_iteration: Callback that receives each iteration's number and ranks. It must not
            retain the DataFrame.
    """
    if iterations is None and (until is None or specs[0].alpha == 0):
        raise ValueError(
            "a run without a last iteration needs a condition and an alpha above 0"
        )
    validate_iterations(iterations or 0)

    graph = _PageRankGraph(edges, vertices, specs, rules)
    history = []
    message_count = graph.rows * len(graph.sent)
    is_large = should_pack_edges(graph.links, vertices, message_count)
    no_callbacks = until is None and after_iteration is None
    if is_large and no_callbacks and graph.suits_blocks(iterations - completed):
        return graph.rank_in_blocks(completed, iterations)
    # Packing takes about ten iterations to amortize.
    use_packed = iterations is None and is_large
    row_count = (
        max(message_count, graph.rows * PACKED_ROW_WEIGHT)
        if use_packed
        else message_count
    )
    with Loop(vertices.sparkSession, row_count) as loop:
        if use_packed:
            loop_edges = PackedEdges(loop, graph.links, graph.hot_sources, graph.sent)
        else:
            loop_edges = loop.pin(graph.links, graph.hot_sources)
        state, totals = graph.first_state()
        for iteration in itertools.islice(itertools.count(1), completed, iterations):
            dangling_mass = totals["_mass_0"]
            state = graph.next_state(loop_edges, state, totals, iteration - completed)
            state, totals = loop.advance(state, **graph.metrics)
            report = IterationReport(
                iteration,
                dangling_mass,
                totals["total"],
                totals["moved"],
                totals["drift"],
            )
            history.append(report)
            _log_report(report)
            if after_iteration is not None:
                after_iteration(iteration, state.select(*graph.result_columns))
            if until is not None and until(report):
                break
        return PageRankResult(loop.result(state.select(*graph.result_columns)), history)


def _log_report(report: IterationReport) -> None:
    log.info(
        "iteration %d: dangling mass %r, total %r, movement %r, drift %.3g", *report
    )


def _flag_or_true(column: str | None) -> Column:
    return F.lit(True) if column is None else F.col(column)


def _sum_or_zero(value: Column | str) -> Column:
    return F.coalesce(F.sum(value), F.lit(0.0))


def _get_message_source_indices(
    specs: Sequence[RankVectorSpec], rules: PropagationRules
) -> list[int]:
    """Map each rank vector to the index of the vector whose messages it uses, possibly itself."""

    def find_source_index(spec_index: int, spec: RankVectorSpec) -> int:
        if spec.start or rules.contribution != "split" or not 0 < spec.alpha < 1:
            return spec_index
        return min(
            (other.alpha, index)
            for index, other in enumerate(specs)
            if other.alpha > 0
            and other == replace(spec, column=other.column, alpha=other.alpha)
        )[1]

    return [find_source_index(index, spec) for index, spec in enumerate(specs)]


def _build_block_steps(
    specs: Sequence[RankVectorSpec],
    sizes: list[int],
    initial_masses: list[float],
    iterations: int,
) -> tuple[InitFn, UpdateFn]:
    """Build the init and update functions that run the iteration on a block's arrays.

    The final block state holds the block's partial metrics for every iteration. The functions are
    nested so that they are pickled by value and run on executors without this package installed.
    """
    alphas = [spec.alpha for spec in specs]

    def build_block_state(columns, ranks, reports):
        contributions = np.zeros_like(ranks)
        masses = np.zeros(len(ranks))
        for index, rank in enumerate(ranks):
            divisor = columns[f"divisor_{index}"]
            dangling_fraction = columns[f"held_{index}"]
            np.divide(rank, divisor, out=contributions[index], where=divisor != 0)
            masses[index] = (rank * dangling_fraction)[dangling_fraction != 0].sum()
        return BlockState(contributions, masses, (ranks[0], reports))

    def initialize(columns):
        ranks = [
            columns.get(f"start_{index}", columns[f"credited_{index}"] / size)
            for index, size in enumerate(sizes)
        ]
        return build_block_state(columns, np.array(ranks, "f8"), [])

    def update(columns, step, incoming):
        masses = initial_masses if step == 1 else incoming.totals
        ranks, (previous, reports) = incoming.vectors, incoming.kept
        for index, (alpha, size) in enumerate(zip(alphas, sizes)):
            home_share = columns[f"home_{index}"] / size
            teleport = columns[f"credited_{index}"] / size
            propagated = ranks[index] + masses[index] * home_share
            ranks[index] = np.where(
                columns["known"], alpha * teleport + (1 - alpha) * propagated, 0
            )
        delta = np.where(
            columns["started" if step == 1 else "known"], abs(ranks[0] - previous), 0
        )
        drift = (delta / np.maximum(ranks[0], LEADER_RANK_THRESHOLD / sizes[0])).max(
            initial=0.0
        )
        reports = [
            *reports,
            [float(x) for x in (masses[0], ranks[0].sum(), delta.sum(), drift)],
        ]
        if step == iterations:
            return BlockState(ranks, kept=reports)
        return build_block_state(columns, ranks, reports)

    return initialize, update


class _PageRankGraph:
    """Graph statistics and the query plans for the initial and subsequent vertex states.

    In addition to the caller's columns and the ranks, the state has these columns for each edge
    weight: ``_divisor_i``, which converts a rank into the contribution per unit of weight and is
    null without out-edges, and, if there is a sink, ``_sunk_i``, the weight of the edges to it.
    """

    def __init__(
        self,
        edges: DataFrame,
        vertices: DataFrame,
        specs: Sequence[RankVectorSpec],
        rules: PropagationRules,
    ) -> None:
        self._caller = vertices.sparkSession
        self._surfers = list(specs)
        self._rules = rules
        self.guides = _get_message_source_indices(specs, rules)
        self.sent = {
            specs[index].column: specs[index].weight
            for index in sorted(set(self.guides))
        }
        self._weights = list(dict.fromkeys(spec.weight for spec in specs))
        self.links = drop_null_edges(edges).select(
            "src", "dst", *filter(None, self._weights)
        )

        rank_columns = [spec.column for spec in specs]
        passthrough_columns = [
            name for name in vertices.columns if name not in rank_columns
        ]
        self.result_columns = passthrough_columns + rank_columns
        out_edge_aggs = self._outflows()
        self._fixed_columns = passthrough_columns + list(out_edge_aggs)

        # Unknown sources send no rank, but their edges add to the data size and may be hot keys.
        source_stats = self.links.groupBy(F.col("src").alias("id")).agg(
            F.count("*").alias("_links"),
            *(agg.alias(name) for name, agg in out_edge_aggs.items()),
        )
        is_first = F.row_number().over(Window.partitionBy("id").orderBy("id")) == 1
        ids = vertices.withColumn("_vertex", is_first).join(source_stats, "id", "full")
        ids, self._census = checkpoint_and_measure(ids, **self._census_metrics())
        if (duplicate_id := self._census["repeated"]) is not None:
            raise ValueError(
                f"vertex ids must be unique, but {duplicate_id} is repeated"
            )

        self._vertices = ids.filter("_vertex")
        self.rows = max(self._census["ids"], self._census["links"] or 0)
        self.hot_sources = HotKeys.from_counts(
            ids, "id", "_links", self._census["widest"] or 0
        )

    def _outflows(self) -> dict[str, Column]:
        """Return the aggregates over each vertex's out-edges that are stored in the state."""
        aggs = {}
        for index, name in enumerate(self._weights):
            weight = F.lit(1.0) if name is None else F.col(name).cast("double")
            divisor = (
                F.sum(weight) if self._rules.contribution == "split" else F.lit(1.0)
            )
            aggs[f"_divisor_{index}"] = F.when(F.sum(weight) > 0, divisor)
            if self._rules.sink_id is not None:
                to_sink = F.col("dst") == self._rules.sink_id
                aggs[f"_sunk_{index}"] = F.sum(F.when(to_sink, weight))
        return aggs

    def _census_metrics(self) -> dict[str, Column]:
        """Return aggregates for the graph size and each rank vector's N and initial dangling mass.

        Uniform initial ranks are taken as 1 here and normalized later.
        """
        metrics = {
            "ids": F.count("*"),
            "links": F.sum("_links"),
            "widest": F.max("_links"),
            "repeated": F.min(F.when(~F.col("_vertex"), F.col("id"))),
        }
        for index, spec in enumerate(self._surfers):
            is_home = F.col("_vertex") & _flag_or_true(spec.home)
            uniform_rank = F.when(is_home & _flag_or_true(spec.credited), 1.0)
            initial_rank = F.col(spec.start) if spec.start else uniform_rank
            metrics[f"home_{index}"] = F.count_if(is_home)
            metrics[f"mass_{index}"] = self._dangling_mass(spec, initial_rank)
        return metrics

    def _size(self, index: int) -> int:
        """Return the vertex count N for a rank vector."""
        return self._rules.num_vertices or max(self._census[f"home_{index}"], 1)

    def _per_weight(self, prefix: str, spec: RankVectorSpec) -> Column:
        return F.col(f"{prefix}_{self._weights.index(spec.weight)}")

    def _held(self, spec: RankVectorSpec, rank: Column) -> Column:
        """Return the part of a vertex's ``rank`` that is redistributed as dangling mass."""
        divisor = self._per_weight("_divisor", spec)
        is_dangling = (
            divisor.isNull()
            if self._rules.dangling is None
            else F.col(self._rules.dangling)
        )
        dangling_rank = F.when(is_dangling, rank)
        if self._rules.sink_id is not None:
            dangling_rank = dangling_rank.otherwise(
                rank * self._per_weight("_sunk", spec) / divisor
            )
        return dangling_rank

    def _dangling_mass(self, spec: RankVectorSpec, rank: Column) -> Column:
        return _sum_or_zero(self._held(spec, rank))

    @cached_property
    def _masses(self) -> dict[str, Column]:
        return {
            f"_mass_{index}": self._dangling_mass(spec, F.col(spec.column))
            for index, spec in enumerate(self._surfers)
        }

    @cached_property
    def metrics(self) -> dict[str, Column]:
        """Per-iteration aggregates: all dangling masses and the first vector's convergence."""
        rank = self._surfers[0].column
        drift_scale = F.greatest(rank, F.lit(LEADER_RANK_THRESHOLD / self._size(0)))
        drift = F.coalesce(F.max(F.col("_moved") / drift_scale), F.lit(0.0))
        return {
            **self._masses,
            "total": _sum_or_zero(rank),
            "moved": _sum_or_zero("_moved"),
            "drift": drift,
        }

    @cached_property
    def _groups(self) -> tuple[int, int, HotKeys]:
        """The number of subgraphs, the total size of their keys in bytes, and the hot keys."""
        group_column = self._rules.within
        groups = self._vertices.groupBy(group_column).count()
        key_bytes = F.zeroifnull(
            F.sum(F.octet_length(F.col(group_column).cast("string")))
        )
        count, size_bytes, max_group_size = groups.agg(
            F.count("*"), key_bytes, F.max("count")
        ).first()
        return (
            count,
            size_bytes,
            HotKeys.from_counts(groups, group_column, "count", max_group_size),
        )

    def _with_group_totals(
        self, state: DataFrame, masses: dict[str, Column]
    ) -> DataFrame:
        """Join each vertex with the ``_size`` and ``masses`` of its subgraph."""
        count, size_bytes, hot_keys = self._groups
        mass_aggs = [mass.alias(name) for name, mass in masses.items()]
        totals = state.groupBy(self._rules.within).agg(
            F.count("*").alias("_size"), *mass_aggs
        )
        return lookup(
            state,
            totals,
            self._rules.within,
            hot=hot_keys,
            table_rows=count,
            table_bytes=size_bytes,
        )

    def _landing(self, index: int) -> Column:
        """Return 1 / N for the rank vector's ``home`` vertices and 0 for all others."""
        size = (
            F.lit(self._size(index)) if self._rules.within is None else F.col("_size")
        )
        return F.when(_flag_or_true(self._surfers[index].home), 1.0 / size).otherwise(
            0.0
        )

    def _teleport(self, index: int) -> Column:
        return F.when(
            _flag_or_true(self._surfers[index].credited), self._landing(index)
        ).otherwise(0.0)

    def first_state(self) -> tuple[DataFrame, dict[str, Any]]:
        """Return the vertices with their initial ranks, and the initial dangling masses."""
        initial_ranks, masses = [], {}
        for index, spec in enumerate(self._surfers):
            initial_rank = F.col(spec.start) if spec.start else self._teleport(index)
            initial_ranks.append(initial_rank.alias(spec.column))
            scale = 1 if spec.start else self._size(index)
            masses[f"_mass_{index}"] = self._census[f"mass_{index}"] / scale
        if self._rules.within is None:
            return self._vertices.select(*self._fixed_columns, *initial_ranks), masses
        state = self._with_group_totals(self._vertices, {}).select(
            *self._fixed_columns, *initial_ranks
        )
        return checkpoint_and_measure(state, **self._masses)

    @cached_property
    def _formulas(self) -> tuple[list[Column], list[Column], list[Column]]:
        """Expressions for the outgoing messages, their aggregation, and the next state."""
        contributions, sums, ranks = [], [], {}
        for index in sorted(set(self.guides)):
            spec = self._surfers[index]
            rank = F.col(spec.column)
            contributions.append(
                (rank / self._per_weight("_divisor", spec)).alias(spec.column)
            )
            message = rank * F.col(spec.weight) if spec.weight else rank
            sums.append(F.sum(message).alias(f"_incoming_{index}"))
            incoming = F.coalesce(f"_incoming_{index}", F.lit(0.0))
            dangling_share = F.col(f"_mass_{index}") * self._landing(index)
            teleport = self._teleport(index)
            ranks[index] = compute_damped_rank(
                spec.alpha, teleport, incoming, dangling_share
            )
        for index, (spec, source_index) in enumerate(zip(self._surfers, self.guides)):
            if index != source_index:
                source_delta = ranks[source_index] - F.col(
                    self._surfers[source_index].column
                )
                rank = F.col(spec.column) + F.col(f"_pace_{index}") * source_delta
                # Clamp so that rounding errors cannot push a rank below its teleport term.
                ranks[index] = F.greatest(rank, spec.alpha * self._teleport(index))
        updates = [
            ranks[index].alias(spec.column) for index, spec in enumerate(self._surfers)
        ]
        delta = F.abs(ranks[0] - F.col(self._surfers[0].column)).alias("_moved")
        return (
            [F.col("id"), *contributions],
            sums,
            [*map(F.col, self._fixed_columns), *updates, delta],
        )

    def _paces(self, step: int) -> dict[str, Column]:
        """Return the ratio of each derived vector's delta to its source vector's at ``step``."""
        damping = [1 - spec.alpha for spec in self._surfers]
        return {
            f"_pace_{index}": non_inlined_literal(
                (damping[index] / damping[source_index]) ** step
            )
            for index, source_index in enumerate(self.guides)
            if index != source_index
        }

    def next_state(
        self,
        edges: PartitionedEdges | PackedEdges,
        state: DataFrame,
        totals: dict[str, Any],
        step: int,
    ) -> DataFrame:
        """Compute the state after this run's ``step`` from the previous state and ``totals``."""
        contributions, sums, updates = self._formulas
        senders = state.select(contributions)
        if delta_ratios := self._paces(step):
            state = state.withColumns(delta_ratios)
        if self._rules.within is None:
            state = state.withColumns(
                {name: non_inlined_literal(totals[name]) for name in self._masses}
            )
        else:
            state = self._with_group_totals(state, self._masses)
        if isinstance(edges, PartitionedEdges):
            return aggregate_messages(state, edges.send(senders), *sums).select(updates)
        incoming_columns = [f"_incoming_{index}" for index in sorted(set(self.guides))]
        incoming = edges.sums(senders).toDF("id", *incoming_columns)
        return state.join(incoming, "id", "left").select(updates)

    def suits_blocks(self, iterations: int) -> bool:
        """Return whether to use blocks: enough iterations, no subgraphs, no shared messages."""
        is_supported = self._rules.within is None and len(self.sent) == len(
            self._surfers
        )
        return is_supported and iterations >= _MIN_ITERATIONS_FOR_BLOCKS

    def _block_columns(self) -> DataFrame:
        """Select the vertex columns required by :func:`_build_block_steps`."""
        has_initial_rank = _flag_or_true(self._surfers[0].start).isNotNull()
        columns = {"id": F.col("id"), "known": F.lit(True), "started": has_initial_rank}
        for index, spec in enumerate(self._surfers):
            columns[f"home_{index}"] = _flag_or_true(spec.home)
            columns[f"credited_{index}"] = _flag_or_true(spec.home) & _flag_or_true(
                spec.credited
            )
            columns[f"divisor_{index}"] = self._per_weight("_divisor", spec)
            columns[f"held_{index}"] = self._held(spec, F.lit(1.0))
            if spec.start:
                columns[f"start_{index}"] = F.col(spec.start).cast("double")
        return (
            self._vertices.filter("id IS NOT NULL")
            .select(*columns.values())
            .toDF(*columns)
        )

    def rank_in_blocks(self, completed: int, iterations: int) -> PageRankResult:
        """Run the remaining iterations on array blocks, without intermediate vertex rows."""
        sizes = [self._size(index) for index in range(len(self._surfers))]
        masses = [float(mass) for mass in self.first_state()[1].values()]
        step_fns = _build_block_steps(
            self._surfers, sizes, masses, iterations - completed
        )
        columns = list(self.sent)
        weights = list(self.sent.values())
        row_count = self.rows * max(len(columns), BLOCK_ROW_WEIGHT)
        with Loop(self._caller, row_count) as loop:
            graph = BlockedGraph(
                loop, self.links, self.hot_sources, weights, self._block_columns()
            )
            ranks, reports = graph.run(
                *step_fns, [False] * (iterations - completed), columns
            )
            ranks = loop.adopt(self._vertices).drop(*columns).join(ranks, "id", "left")
            ranks = loop.result(loop.advance(ranks.select(*self.result_columns))[0])
        history = []
        for step, iteration in enumerate(range(completed + 1, iterations + 1)):
            mass, total, delta, drift = zip(
                *([block[step] for block in reports] or [[0.0] * 4])
            )
            history.append(
                IterationReport(iteration, mass[0], sum(total), sum(delta), max(drift))
            )
            _log_report(history[-1])
        return PageRankResult(ranks, history)
