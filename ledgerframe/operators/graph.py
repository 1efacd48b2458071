"""Label propagation along the edges of a directed graph, iterated until convergence.

This loop implements every cascade and dependency search in the library. Each iteration joins only
the nodes whose label just improved with the edges, and is checkpointed to truncate the query plan.
Only that frontier is moved: it is either broadcast or shuffled to match the edges and known labels,
which are partitioned once. Cycles are supported and there is no depth limit.
On small graphs checkpointing dominates the cost, so several iterations share one checkpoint.

A node is identified by one or more non-null columns. An edge has those columns for its source
node, and their :func:`target` columns for its target node.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property
from itertools import repeat

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from ledgerframe.operators.keyed import summarize, union_all
from ledgerframe.session import run_concurrently, get_shuffle_partitions
from ledgerframe.sources.scratch import (
    SizedCheckpoint,
    StagingArea,
    fits_broadcast,
    materialize,
)

LABEL = "_label"

_HOPS = "_hops"
# The best label that a node has already propagated along its outgoing edges.
_PASSED = "_passed"
# Number of iterations per checkpoint on small graphs.
_STEPS_PER_STRIDE = 6
# After this many iterations the graph is considered deep and shortcut edges are added.
_PLAIN_STEPS = 16
# Cap shortcuts at 2**28 hops so that path lengths fit in an int.
_MAX_DOUBLINGS = 28
# Accumulated labels are compacted into one checkpoint after this many iterations.
_STEPS_PER_MERGE = 16
# Nodes with a lower out-degree than this are not worth salting.
_MIN_HUB = 1000


@dataclass(frozen=True)
class LabelRule:
    """Defines how labels are compared and how they are updated over a number of hops."""

    lowest_wins: bool
    advance: Callable[[Column, Column], Column] = lambda label, _hops: label

    def best(self, label: Column | str) -> Column:
        """Aggregate labels to their minimum or maximum, depending on the rule."""
        return F.min(label) if self.lowest_wins else F.max(label)

    def best_of(self, labels: Sequence[Column]) -> Column:
        """Return the best of a row's label columns, ignoring nulls."""
        best_fn = least if self.lowest_wins else greatest
        return best_fn(*labels) if len(labels) > 1 else labels[0]

    def holds(self, current: Column, candidate: Column) -> Column:
        """Return whether the ``current`` label is at least as good as the ``candidate``."""
        return current <= candidate if self.lowest_wins else current >= candidate


LOWEST = LabelRule(lowest_wins=True)
HIGHEST = LabelRule(lowest_wins=False)
SHORTEST_PATH = LabelRule(lowest_wins=True, advance=lambda length, hops: length + hops)
# This rule converges only on acyclic graphs.
LONGEST_PATH = LabelRule(lowest_wins=False, advance=lambda length, hops: length + hops)


def target(column: str) -> str:
    """Return the name of the given node column on the target side of an edge."""
    return f"_to_{column}"


def select_best_labels(candidates: DataFrame, rule: LabelRule) -> DataFrame:
    """Return the best ``LABEL`` for each distinct combination of the other columns."""
    key_cols = [name for name in candidates.columns if name != LABEL]
    return candidates.groupBy(*key_cols).agg(rule.best(LABEL).alias(LABEL))


class EdgeTable:
    """Staged edges that are joined with successive frontiers and shuffled at most once."""

    def __init__(self, links: DataFrame, node: Sequence[str], staging: StagingArea):
        self._node, self._staging = list(node), staging
        hops = _HOPS if _HOPS in links.columns else f"1 AS {_HOPS}"
        self.rows = staging.keep(links.selectExpr(*node, *map(target, node), hops))

    @cached_property
    def is_small(self) -> bool:
        """Whether the edges are small enough to broadcast."""
        return fits_broadcast(self.rows)

    def leaving(self, frontier: SizedCheckpoint) -> DataFrame:
        """Return the outgoing edges of the frontier's nodes, with the frontier's other columns."""
        if frontier.is_small:
            return self.rows.join(frontier.for_join(), self._node)
        all_salts = expr("explode(sequence(0L, _parts - 1))")
        replicated = (
            self._with_parts(frontier.frame)
            .withColumn("_part", all_salts)
            .drop("_parts")
        )
        return self._laid_out.join(replicated, [*self._node, "_part"]).drop("_part")

    @cached_property
    def _hubs(self) -> SizedCheckpoint:
        """Skewed nodes whose edges would fill half a partition, with salt counts in ``_parts``."""
        threshold = max(
            self.rows.count() // (2 * get_shuffle_partitions(self._staging.spark)),
            _MIN_HUB,
        )
        salt_counts = self.rows.groupBy(self._node).agg(
            ceil(count("*") / threshold).alias("_parts")
        )
        return materialize(salt_counts.where("_parts > 1"))

    @cached_property
    def _laid_out(self) -> DataFrame:
        salt = pmod(xxhash64(*map(target, self._node)), "_parts")
        salted_edges = (
            self._with_parts(self.rows.distinct())
            .withColumn("_part", salt)
            .drop("_parts")
        )
        return self._staging.lay_out(salted_edges, [*self._node, "_part"])

    def _with_parts(self, rows: DataFrame) -> DataFrame:
        if not self._hubs.rows:
            return rows.withColumn("_parts", lit(1))
        # Safe to broadcast: there are at most about two hubs per shuffle partition.
        return rows.join(broadcast(self._hubs.frame), self._node, "left").fillna(
            {"_parts": 1}
        )


def propagate_labels(
    links: DataFrame | EdgeTable, seeds: DataFrame, node: Sequence[str], rule: LabelRule
) -> SizedCheckpoint:
    """Return the best label of every node reachable from ``seeds``, including the seeds.

    ``seeds`` has the ``node`` columns and a non-null ``LABEL``. Any additional columns act as
    grouping keys: labels are propagated independently within each group.
    """
    node = list(node)
    group_cols = [name for name in seeds.columns if name not in (*node, LABEL)]
    target_keys = [col(target(name)).alias(name) for name in node] + group_cols
    best_candidate = rule.best(rule.advance(col(LABEL), col(_HOPS))).alias(LABEL)
    with StagingArea(seeds.sparkSession) as staging:
        frontier, direct_edges = run_concurrently(
            seeds.sparkSession,
            lambda: materialize(
                select_best_labels(seeds.select(*node, *group_cols, LABEL), rule)
            ),
            lambda: (
                links
                if isinstance(links, EdgeTable)
                else EdgeTable(links, node, staging)
            ),
        )
        labels, frontier, steps = _propagate_with_broadcast(
            frontier, direct_edges, node, rule
        )
        state = _LabelState(labels, rule, staging)
        edge_tables = _iter_edge_tables(
            direct_edges, node, staging, _PLAIN_STEPS - steps
        )
        while frontier.rows:
            out_edges = union_all(
                table.leaving(frontier) for table in next(edge_tables)
            )
            frontier = state.improve(
                out_edges.groupBy(*target_keys).agg(best_candidate), frontier.is_small
            )
            if state.steps >= (_STEPS_PER_MERGE if frontier.rows else 1):
                merged = materialize(select_best_labels(state.labels.frame, rule))
                state = _LabelState(merged, rule, staging)
    return state.labels


def find_strongly_connected_components(links: DataFrame, node: str) -> DataFrame:
    """Return the ``component`` and its ``size`` for each node on a cycle with other nodes.

    A component is identified by its minimum node. Each node is labelled with its minimum ancestor
    and minimum descendant; if they are equal, that is its component. Nodes with different label
    pairs cannot share a cycle, so the search repeats only on edges between unresolved nodes with
    the same pair. Unlike a transitive closure, this never holds more than two rows per node. Both
    sides of each join grow with the graph, so they are shuffled rather than broadcast.
    """
    target_col = target(node)
    components = [links.selectExpr(node, f"{node} AS component").limit(0)]
    remaining_edges = materialize(
        _trim_edges(
            links.select(node, target_col).where(f"{node} <> {target_col}"), node
        )
    )
    while remaining_edges.rows:
        bidirectional = remaining_edges.frame.selectExpr(
            f"""stack(2, true, true, {node}, {target_col}, false, false, {target_col}, {node})
                AS (forward, {target("forward")}, {node}, {target_col})"""
        )
        endpoints = bidirectional.selectExpr(
            "forward", f"explode(array({node}, {target_col})) AS {node}"
        )
        seeds = endpoints.withColumn(LABEL, col(node))
        min_labels = propagate_labels(
            bidirectional, seeds, [node, "forward"], LOWEST
        ).frame.hint("merge")
        min_ancestors = min_labels.where("forward").selectExpr(
            node, f"{LABEL} AS above"
        )
        min_descendants = min_labels.where("NOT forward").selectExpr(
            node, f"{LABEL} AS below"
        )
        pairs = materialize(min_ancestors.join(min_descendants, node))

        components.append(
            pairs.frame.where("above = below").selectExpr(node, "above AS component")
        )
        unresolved = pairs.frame.hint("merge").where("above <> below")
        same_pair_edges = remaining_edges.frame.join(unresolved, node).join(
            unresolved.withColumnRenamed(node, target_col),
            [target_col, "above", "below"],
            "left_semi",
        )
        remaining_edges = materialize(
            _trim_edges(
                materialize(same_pair_edges.select(node, target_col)).frame, node
            )
        )
    members = union_all(components)
    sizes = summarize(members, ["component"], count("*").cast("int").alias("size"))
    return members.join(sizes.where("size > 1"), "component")


def _trim_edges(links: DataFrame, node: str) -> DataFrame:
    """Drop edges whose source has in-degree 0 or target has out-degree 0; no cycle uses them."""
    target_col = target(node)
    target_nodes = summarize(links.selectExpr(f"{target_col} AS {node}"), [node]).hint(
        "merge"
    )
    source_nodes = summarize(
        links.selectExpr(f"{node} AS {target_col}"), [target_col]
    ).hint("merge")
    return links.join(target_nodes, node, "left_semi").join(
        source_nodes, target_col, "left_semi"
    )


def _propagate_with_broadcast(
    seeds: SizedCheckpoint, links: EdgeTable, node: list[str], rule: LabelRule
) -> tuple[SizedCheckpoint, SizedCheckpoint, int]:
    """Run the first iterations in batches; return the labels, frontier and iteration count.

    The edges are broadcast once per batch and every iteration processes all labels, so this stops
    as soon as either exceeds the broadcast threshold or the graph turns out to be deep.
    """
    group_cols = [name for name in seeds.frame.columns if name not in (*node, LABEL)]
    is_updated = expr(f"{LABEL} IS DISTINCT FROM {_PASSED}")
    broadcast_edges = broadcast(
        links.rows.withColumnsRenamed({name: f"_from_{name}" for name in node})
    )
    join_condition = [is_updated, *(expr(f"{name} = _from_{name}") for name in node)]
    source_row = struct(*node, LABEL, col(LABEL).alias(_PASSED))
    target_row = struct(
        *(col(target(name)).alias(name) for name in node),
        rule.advance(col(LABEL), col(_HOPS)).alias(LABEL),
        lit(None).alias(_PASSED),
    )
    endpoint_rows = inline(
        array(source_row, when(isnull(_HOPS), source_row).otherwise(target_row))
    )
    aggregates = [rule.best(name).alias(name) for name in (LABEL, _PASSED)]

    labels = replace(seeds, frame=seeds.frame.withColumn(_PASSED, lit(None)))
    frontier, steps = seeds, 0
    while frontier.rows and steps < _PLAIN_STEPS and labels.is_small and links.is_small:
        labels_df = labels.frame
        for _step in range(_STEPS_PER_STRIDE):
            candidates = labels_df.join(broadcast_edges, join_condition, "left").select(
                *group_cols, endpoint_rows
            )
            labels_df = candidates.groupBy(*node, *group_cols).agg(*aggregates)
        labels = materialize(labels_df)
        steps = steps + _STEPS_PER_STRIDE
        frontier = materialize(labels.frame.where(is_updated).drop(_PASSED))
    return replace(labels, frame=labels.frame.drop(_PASSED)), frontier, steps


class _LabelState:
    """Propagation state: the initial labels plus the updates from ``steps`` later iterations."""

    def __init__(self, labels: SizedCheckpoint, rule: LabelRule, staging: StagingArea):
        self.labels, self.steps = labels, 0
        self._staging = staging
        self._holders = [name for name in labels.frame.columns if name != LABEL]
        self._no_news = [col(f"_rival_{name}") == col(name) for name in self._holders]
        self._no_news.append(rule.holds(col(f"_rival_{LABEL}"), col(LABEL)))
        self._laid_out: list[DataFrame] = []
        self._loose = [labels.frame]

    def improve(
        self, candidates: DataFrame, is_small_frontier: bool
    ) -> SizedCheckpoint:
        """Add and return the candidate labels that improve on the existing ones."""
        if self.labels.is_small:
            existing_dfs = [self.labels.for_join()]
        elif not is_small_frontier:
            existing_dfs = self._in_place()
        else:
            # In the long tail of a large search, a semi join selects the few relevant labels.
            checkpoint = materialize(candidates)
            matching_labels = self.labels.frame.join(
                checkpoint.for_join(), self._holders, "left_semi"
            )
            candidates = checkpoint.frame
            existing_dfs = (
                [matching_labels] if checkpoint.is_small else self._in_place()
            )
        for labels in existing_dfs:
            renamed = labels.toDF(*(f"_rival_{name}" for name in labels.columns))
            candidates = candidates.join(renamed, self._no_news, "left_anti")
        updates = materialize(candidates)
        if updates.rows:
            self.labels, self.steps = self.labels.union(updates), self.steps + 1
            self._loose.append(updates.frame)
        return updates

    def _in_place(self) -> list[DataFrame]:
        """Return all labels as batches, each partitioned by key only once."""
        if self._loose:
            self._laid_out.append(
                self._staging.lay_out(union_all(self._loose), self._holders)
            )
            self._loose = []
        return self._laid_out


def _iter_edge_tables(
    direct_edges: EdgeTable, node: list[str], staging: StagingArea, direct_steps: int
) -> Iterator[list[EdgeTable]]:
    """Yield each iteration's edge tables: direct edges first, then also longer shortcut edges.

    Shortcuts use pointer jumping. Each node picks one incoming edge, the lowest by the last node
    column, and every further iteration doubles its length. A chain of a million rows therefore
    takes about forty iterations, and each iteration adds at most one shortcut edge per node.
    """
    tables = [direct_edges]
    yield from repeat(tables, direct_steps)

    target_cols = [target(name) for name in node]
    non_loop_edges = direct_edges.rows.where(
        " OR ".join(f"{name} <> {target(name)}" for name in node)
    )
    predecessors = non_loop_edges.groupBy(*target_cols, _HOPS).agg(
        F.min(struct(node[::-1])).alias("start")
    )
    shortcuts = staging.keep(predecessors.select("start.*", *target_cols, _HOPS))
    via_cols = [f"_via_{name}" for name in node]
    for _doubling in range(min(shortcuts.count().bit_length(), _MAX_DOUBLINGS)):
        first_half = shortcuts.select(*node, *target_cols).toDF(*node, *via_cols)
        second_half = shortcuts.selectExpr(*node, *target_cols, f"2 * {_HOPS}").toDF(
            *via_cols, *target_cols, _HOPS
        )
        doubled = EdgeTable(first_half.join(second_half, via_cols), node, staging)
        shortcuts = doubled.rows
        if shortcuts.isEmpty():
            break
        tables = [*tables, doubled]
        yield tables
    yield from repeat(tables)
