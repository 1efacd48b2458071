"""Encode the values of multiple keys into a shared set of columns.

This lets all keys in a schema share a single join or aggregation instead of running one per key.
An encoded value consists of the key's index and its parts, each in a column of the matching type,
so composite keys are compared column by column without hashing or string serialization.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, pmod, struct, when

from ledgerframe.operators.catalog.schema import (
    ColumnSet,
    ForeignKey,
    Key,
    resolve_common_types,
)
from ledgerframe.operators.keyed import union_all
from ledgerframe.sources.database import Tables
from ledgerframe.sources.scratch import SizedCheckpoint
from ledgerframe.sources.sieve import Lookup, BloomFilter

KEY_NO = "_key_no"


def quoted(name: str) -> str:
    """Quote a catalog column name as an SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def is_key_non_null(constraint: ColumnSet) -> Column:
    """Return a predicate that is true when all of the constraint's columns are non-null."""
    return F.expr(
        " AND ".join(f"{quoted(name)} IS NOT NULL" for name in constraint.columns)
    )


def key_text(constraint: ColumnSet) -> Column:
    """Format the values of the constraint's columns for reports, e.g. ``12|NULL``."""
    return F.expr(_format_key_sql(map(quoted, constraint.columns)))


class KeyValueEncoder:
    """Encodes the values of ``keys`` and the parent keys of ``foreign_keys`` in :attr:`columns`."""

    def __init__(
        self,
        tables: Tables,
        foreign_keys: Sequence[ForeignKey],
        keys: Sequence[Key] = (),
    ):
        self._tables = tables
        self._foreign_keys = foreign_keys
        # Graph traversals shortcut paths along the lowest key indexes. Long chains come from
        # self-referencing foreign keys, so their parent keys are indexed first.
        sorted_fks = sorted(foreign_keys, key=lambda key: key.table != key.parent.table)
        self.keys = list(dict.fromkeys([*(key.parent for key in sorted_fks), *keys]))
        # A slot is a (position in key, SQL type) pair. Keys with the same slot share a column.
        self._slots = {
            key: list(enumerate(resolve_common_types(tables, [key, *self.onto(key)])))
            for key in self.keys
        }
        all_slots = sorted({slot for slots in self._slots.values() for slot in slots})
        self._parts = {slot: f"_part_{index}" for index, slot in enumerate(all_slots)}
        self.columns = [*self._parts.values(), KEY_NO]

    def of_table(self, table: str) -> list[Key]:
        """Return the encoded keys that belong to ``table``."""
        return [key for key in self.keys if key.table == table]

    def onto(self, key: Key) -> list[ForeignKey]:
        """Return the foreign keys that reference ``key``."""
        return [
            foreign_key
            for foreign_key in self._foreign_keys
            if foreign_key.parent == key
        ]

    def encode(self, constraint: Key | ForeignKey) -> list[Column]:
        """Encode a row's key or foreign key value, even if it contains nulls."""
        part_exprs = self._own_parts(constraint)
        encoded_parts = [
            F.expr(
                f"{part_exprs.get(part_col) or _get_padding_literal(sql_type)} AS {part_col}"
            )
            for (_, sql_type), part_col in self._parts.items()
        ]
        return [*encoded_parts, F.expr(f"{self._number(constraint)} AS {KEY_NO}")]

    def decode(self, key: Key) -> list[Column]:
        """Alias the encoded columns of ``key`` back to their original names."""
        return [
            col(part_col).alias(name)
            for part_col, name in zip(self._own_parts(key), key.columns)
        ]

    def explode(
        self, constraints: Iterable[Key | ForeignKey], include_name: bool = False
    ) -> Column:
        """Explode each row into one encoded value per constraint, all null if any part is null.

        If ``include_name`` is set, append a ``constraint_name`` column.
        """

        def build_key_struct(constraint: Key | ForeignKey) -> Column:
            name_cols = (
                [lit(constraint.name).alias("constraint_name")] if include_name else []
            )
            return when(
                is_key_non_null(constraint),
                struct(*self.encode(constraint), *name_cols),
            )

        return inline(array(*map(build_key_struct, constraints)))

    def references(self) -> DataFrame:
        """Encode every non-null reference, with its ``constraint_name`` and ``table_name``."""

        def explode_table_references(name: str) -> DataFrame:
            encoded_refs = self.explode(
                (key for key in self._foreign_keys if key.table == name), True
            )
            return self._tables[name].select(
                encoded_refs, lit(name).alias("table_name")
            )

        table_names = sorted({key.table for key in self._foreign_keys})
        return union_all(map(explode_table_references, table_names)).where(
            f"{KEY_NO} IS NOT NULL"
        )

    def join(
        self,
        df: DataFrame,
        constraint: Key | ForeignKey,
        key_values: SizedCheckpoint,
        how: str,
    ) -> DataFrame:
        """Join ``df`` to ``key_values`` on the constraint's columns and drop the encoded columns.

        All ``key_values`` must belong to the constraint's key. Primary and unique keys use
        null-safe equality, while nulls in a foreign key never match.
        """
        is_foreign_key = isinstance(constraint, ForeignKey)
        key_index = self._number(constraint)
        join_conditions = [
            F.expr(f"{part_expr} {'=' if is_foreign_key else '<=>'} {part_col}")
            for part_col, part_expr in self._own_parts(constraint).items()
        ]
        if is_foreign_key and how == "left" and not key_values.is_small:
            # Optional foreign keys are mostly null, which would skew the join onto one task.
            # Salt those rows with negative indexes, which cannot match a real key.
            salt = -1 - pmod(F.hash(quoted(df.columns[0])), lit(2**30))
            salted_key_index = when(is_key_non_null(constraint), key_index).otherwise(
                salt
            )
            join_conditions.append(salted_key_index == col(KEY_NO))
        return df.join(key_values.for_join(), join_conditions, how).drop(*self.columns)

    def sieve(
        self, constraint: Key | ForeignKey, key_values: SizedCheckpoint
    ) -> BloomFilter:
        """Build a Bloom filter that selects the rows that may have a match in :meth:`join`."""
        part_exprs = self._own_parts(constraint)
        return BloomFilter(
            key_values, list(part_exprs), list(map(F.expr, part_exprs.values()))
        )

    def lookup(
        self,
        constraint: Key | ForeignKey,
        key_values: SizedCheckpoint,
        column: str,
        name: str,
    ) -> Lookup:
        """Return a Bloom filter and a left :meth:`join` that looks up ``column`` as ``name``."""

        def join(df: DataFrame) -> DataFrame:
            return self.join(df, constraint, key_values, "left").withColumnRenamed(
                column, name
            )

        return self.sieve(constraint, key_values), join

    def text(self) -> Column:
        """Format a row's encoded value in the same way as :func:`key_text`."""
        cases = (
            f"WHEN {key_index} THEN {_format_key_sql(self._own_parts(key))}"
            for key_index, key in enumerate(self.keys)
        )
        return F.expr(f"CASE {KEY_NO} {' '.join(cases)} END")

    def _number(self, constraint: Key | ForeignKey) -> int:
        return self.keys.index(_resolve_key(constraint))

    def _own_parts(self, constraint: Key | ForeignKey) -> Mapping[str, str]:
        """Map each encoded column used by a constraint to the SQL expression that populates it."""
        slots = self._slots[_resolve_key(constraint)]
        return {
            self._parts[position, sql_type]: f"CAST({quoted(name)} AS {sql_type})"
            for (position, sql_type), name in zip(
                slots, constraint.columns, strict=True
            )
        }


def _resolve_key(constraint: Key | ForeignKey) -> Key:
    return constraint.parent if isinstance(constraint, ForeignKey) else constraint


def _get_padding_literal(sql_type: str) -> str:
    """Return an SQL constant to pad unused key parts, since nulls would not match in a join."""
    return (
        f"coalesce(try_cast('0' AS {sql_type}), try_cast('1970-01-01' AS {sql_type}))"
    )


def _format_key_sql(exprs: Iterable[str]) -> str:
    concat_args = ", ".join(
        f"coalesce(CAST({expr} AS string), 'NULL')" for expr in exprs
    )
    return f"concat_ws('|', {concat_args})"
