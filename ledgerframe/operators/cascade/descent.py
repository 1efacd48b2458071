"""Propagate labels from rows to their descendants along foreign keys.

The graph's nodes are key values rather than rows: each row adds edges from the values it
references to its own referenceable key values. As a result, only narrow columns are shuffled,
tables need no unique ID, and duplicate rows or keys cause no join fan-out. Tables are visited in
topological order with one join per foreign key. Only tables on or between cycles need iteration.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, when
from pyspark.sql.types import DataType

from ledgerframe.operators.catalog.key_values import KEY_NO, KeyValueEncoder
from ledgerframe.operators.catalog.schema import ForeignKey, Key
from ledgerframe.operators.graph import (
    LABEL,
    LOWEST,
    LabelRule,
    EdgeTable,
    select_best_labels,
    propagate_labels,
    target,
)
from ledgerframe.operators.keyed import union_all
from ledgerframe.sources.database import Tables
from ledgerframe.sources.scratch import SizedCheckpoint, StagingArea, materialize
from ledgerframe.sources.sieve import apply_lookups

# A source row's initial label, null on other rows. Tables without this column have no sources.
OWN = "_own"
# The best label a row inherits from its parents, and the foreign keys it is inherited through.
INHERITED = "_inherited"
THROUGH = "_through"


def foreign_keys_within(
    foreign_keys: Sequence[ForeignKey], table_names: Collection[str]
) -> list[ForeignKey]:
    """Return the foreign keys whose child and parent tables are both in ``table_names``."""
    return [
        key
        for key in foreign_keys
        if key.table in table_names and key.parent.table in table_names
    ]


def reachable_foreign_keys(
    foreign_keys: Sequence[ForeignKey], *roots: str
) -> dict[ForeignKey, int]:
    """Map each foreign key reachable from ``roots`` to its 1-based depth."""
    depths: dict[ForeignKey, int] = {}
    parents, depth = set(roots), 1
    while frontier := [
        key for key in foreign_keys if key.parent.table in parents and key not in depths
    ]:
        depths.update(dict.fromkeys(frontier, depth))
        parents, depth = {key.table for key in frontier}, depth + 1
    return depths


class LinkCache:
    """Caches the edges of cyclic table groups across traversals. Valid only while no key changes."""

    def __init__(self, staging: StagingArea):
        self._staging = staging
        self._stored: dict[tuple[str, ...], EdgeTable] = {}

    def get(
        self, group: Sequence[str], links: DataFrame, node: Sequence[str]
    ) -> EdgeTable:
        """Return the cached edges of a table group; ``links`` is evaluated only on a cache miss."""
        if tuple(group) not in self._stored:
            self._stored[tuple(group)] = EdgeTable(links, node, self._staging)
        return self._stored[tuple(group)]


class LabelPropagation:
    """Propagates labels to the key values of ``tables`` from the rows with an ``OWN`` label.

    The traversal runs eagerly in the constructor.

    Args:
        tables: the tables to traverse; foreign keys involving other tables are ignored.
        foreign_keys: the foreign keys to follow, from parent to child.
        rule: how labels are ranked and updated at each hop.
        passable: predicate for the rows that propagate an inherited label; defaults to all rows.
        apart: grouping columns of the labelled tables; each group is traversed independently.
        links: edge cache for later traversals with the same keys and passable rows.
    """

    def __init__(
        self,
        tables: Tables,
        foreign_keys: Sequence[ForeignKey],
        rule: LabelRule = LOWEST,
        passable: Column | None = None,
        apart: Sequence[str] = (),
        links: LinkCache | None = None,
    ):
        self._tables = tables
        self._foreign_keys = foreign_keys_within(foreign_keys, tables)
        self._rule = rule
        self._passable = passable
        self._apart = list(apart)
        self._links = links
        self._reached: dict[Key, tuple[KeyValueEncoder, SizedCheckpoint]] = {}
        for group in _topological_groups(self._foreign_keys):
            self._search(group)

    def incoming(self, table: str) -> list[ForeignKey]:
        """Return the foreign keys through which ``table`` can inherit a label."""
        reached_fks = (key for key in self._foreign_keys if key.parent in self._reached)
        return [key for key in reached_fks if key.table == table]

    def reached(self) -> dict[Key, SizedCheckpoint]:
        """Return each key's reached values, decoded and with their ``LABEL``, once per traversal."""
        return {
            key: replace(
                checkpoint,
                frame=checkpoint.frame.select(
                    *encoder.decode(key), *self._apart, LABEL
                ),
            )
            for key, (encoder, checkpoint) in self._reached.items()
        }

    def labelled(self, table: str) -> DataFrame:
        """Return each row of ``table`` exactly once, with ``INHERITED`` and ``THROUGH`` added."""
        lookups, labels = [], {}
        for index, key in enumerate(self.incoming(table)):
            encoder, parents = self._reached[key.parent]
            lookups.append(encoder.lookup(key, parents, LABEL, f"_parent_{index}"))
            labels[key.name] = self._handed_down(col(f"_parent_{index}"))
        df = apply_lookups(self._tables[table], lookups)
        best_label = self._rule.best_of(
            [*labels.values()] or [lit(None).cast(self._label_type())]
        )
        fk_names = array(
            *(when(label == best_label, name) for name, label in labels.items())
        )
        return df.select(
            *self._tables[table].columns,
            best_label.alias(INHERITED),
            array_compact(fk_names.cast("array<string>")).alias(THROUGH),
        )

    def _children(self, key: ForeignKey) -> DataFrame:
        """Return the rows reached via ``key`` with their inherited ``LABEL``, once per traversal."""
        encoder, parents = self._reached[key.parent]
        candidates = encoder.sieve(key, parents).candidates(
            self._tables[key.table].drop(*self._apart)
        )
        children = encoder.join(candidates, key, parents, "inner")
        return children.withColumn(LABEL, self._handed_down(col(LABEL)))

    def _handed_down(self, label: Column) -> Column:
        return when(label.isNotNull(), self._rule.advance(label, lit(1)))

    def _search(self, group: list[str]) -> None:
        """Label the referenced keys of a table group. Upstream groups must be processed first."""
        outgoing = [key for key in self._foreign_keys if key.parent.table in group]
        encoder = KeyValueEncoder(self._tables, outgoing)
        key_values = {
            table: encoder.explode(encoder.of_table(table)) for table in group
        }
        entry_labels = [
            df.select(key_values[table], *self._apart, LABEL)
            for table in group
            for df in self._entry_rows(table)
        ]
        if not entry_labels:
            return
        initial_labels = union_all(entry_labels).where(f"{KEY_NO} IS NOT NULL")

        def build_edges(table: str) -> DataFrame:
            parent_values = encoder.explode(
                key for key in outgoing if key.table == table
            )
            df = self._passing(self._tables[table]).select("*", parent_values)
            return df.where(f"{KEY_NO} IS NOT NULL").select(
                *encoder.columns, key_values[table].alias(*map(target, encoder.columns))
            )

        if foreign_keys_within(outgoing, group):
            edges = union_all(map(build_edges, group)).where(
                f"{target(KEY_NO)} IS NOT NULL"
            )
            if self._links:
                edges = self._links.get(group, edges, encoder.columns)
            labels = propagate_labels(
                edges, initial_labels, encoder.columns, self._rule
            )
        else:
            labels = materialize(select_best_labels(initial_labels, self._rule))
        for index, key in enumerate(encoder.keys):
            key_labels = (
                labels.part(col(KEY_NO) == index) if len(encoder.keys) > 1 else labels
            )
            self._reached[key] = encoder, key_labels

    def _entry_rows(self, table: str) -> Iterator[DataFrame]:
        """Yield the source rows and the rows that inherit a ``LABEL`` from visited tables."""
        df = self._tables[table]
        if OWN in df.columns:
            yield df.where(f"{OWN} IS NOT NULL").withColumnRenamed(OWN, LABEL)
        for key in self.incoming(table):
            yield self._passing(self._children(key))

    def _passing(self, rows: DataFrame) -> DataFrame:
        return rows if self._passable is None else rows.where(self._passable)

    def _label_type(self) -> DataType:
        return next(
            df.schema[OWN].dataType for df in self._tables.values() if OWN in df.columns
        )


def _topological_groups(foreign_keys: Sequence[ForeignKey]) -> list[list[str]]:
    """Group referenced tables in topological order; those on or between cycles form one group."""
    remaining = sorted({key.parent.table for key in foreign_keys})
    upstream: list[list[str]] = []
    downstream: list[list[str]] = []
    while remaining:
        edges = foreign_keys_within(foreign_keys, remaining)
        roots = [name for name in remaining if all(key.table != name for key in edges)]
        leaves = [
            name for name in remaining if all(key.parent.table != name for key in edges)
        ]
        if roots:
            upstream.append(roots)
        elif leaves:
            downstream.insert(0, leaves)
        else:
            return [*upstream, remaining, *downstream]
        remaining = [name for name in remaining if name not in (roots or leaves)]
    return upstream + downstream
