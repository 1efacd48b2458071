"""A small random database covering foreign key edge cases, with a row-level reference graph.

``teams`` and ``people`` reference each other, ``people`` is self-referencing, ``seats`` has no
audit columns and no unique key, and ``badges`` references ``seats`` by a composite key.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from ledgerframe.operators.catalog.schema import ForeignKey, Key
from ledgerframe.sources.database import create_literal_table
from ledgerframe.sources.schemas import AUDIT_COLUMNS
from tests.support import (
    DELETED_BY_OTHER,
    EARLIER,
    LIVE,
    DELETED_EARLIER,
    collect_multiset,
)

SCHEMAS = {
    "teams": f"id int, code string, lead bigint, {AUDIT_COLUMNS}",
    "people": f"id int, boss int, team string, {AUDIT_COLUMNS}",
    "seats": "room int, place int, person int",
    "badges": f"id int, room int, place int, {AUDIT_COLUMNS}",
}
COLUMNS = {
    name: [field.split()[0] for field in ddl.split(",")]
    for name, ddl in SCHEMAS.items()
}

_PEOPLE_PK = Key("people_pk", "people", ("id",))
FOREIGN_KEYS = [
    ForeignKey("lead_fk", "teams", ("lead",), _PEOPLE_PK),
    ForeignKey("boss_fk", "people", ("boss",), _PEOPLE_PK),
    ForeignKey(
        "team_fk",
        "people",
        ("team",),
        Key("teams_uk", "teams", ("code",), primary=False),
    ),
    ForeignKey("person_fk", "seats", ("person",), _PEOPLE_PK),
    ForeignKey(
        "seat_fk",
        "badges",
        ("room", "place"),
        Key("seats_pk", "seats", ("room", "place")),
    ),
]

_AUDIT_STATE_WEIGHTS = {
    LIVE: 70,
    DELETED_BY_OTHER: 20,
    DELETED_EARLIER: 3,
    (0, "tester", EARLIER): 4,
    (None, "tester", None): 2,
    (1, None, None): 2,
}

# A row is identified by its table name and row index.
RowId = tuple[str, int]


def _generate_rows() -> dict[RowId, tuple]:
    rng = random.Random(11)

    def maybe_null(value):
        return value if rng.random() < 0.55 else None

    def sample_audit_state():
        return rng.choices(
            list(_AUDIT_STATE_WEIGHTS), list(_AUDIT_STATE_WEIGHTS.values())
        )[0]

    def sample_seat_key():
        return rng.choice(
            [(1, 23), (12, 3), (None, 3), *((room, 1) for room in range(60))]
        )

    rows_by_table = {
        "teams": [
            (n, f"t{n % 37}", maybe_null(rng.randrange(160)), *sample_audit_state())
            for n in range(40)
        ],
        "people": [
            (
                n,
                maybe_null(rng.randrange(160)),
                maybe_null(f"t{rng.randrange(40)}"),
                *sample_audit_state(),
            )
            for n in range(150)
        ],
        "seats": [(*sample_seat_key(), rng.randrange(160)) for _ in range(80)],
        "badges": [(n, *sample_seat_key(), *sample_audit_state()) for n in range(80)],
    }
    rows_by_table["seats"] += rows_by_table["seats"][:25]
    return {
        (name, index): row
        for name, rows in rows_by_table.items()
        for index, row in enumerate(rows)
    }


ROWS = _generate_rows()


def value(row_id: RowId, columns: tuple[str, ...]) -> tuple:
    return tuple(ROWS[row_id][COLUMNS[row_id[0]].index(name)] for name in columns)


# (parent, child) row ID pairs, keyed by foreign key name.
EDGES_BY_FOREIGN_KEY = {
    fk.name: [
        (parent, child)
        for child in ROWS
        if child[0] == fk.table and None not in value(child, fk.columns)
        for parent in ROWS
        if parent[0] == fk.parent.table
        and value(parent, fk.parent.columns) == value(child, fk.columns)
    ]
    for fk in FOREIGN_KEYS
}
EDGES = [edge for edges in EDGES_BY_FOREIGN_KEY.values() for edge in edges]
STAFF_EDGES = [edge for edge in EDGES if edge[1][0] in ("teams", "people")]


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {
        name: create_literal_table(
            spark, [row for row_id, row in ROWS.items() if row_id[0] == name], schema
        )
        for name, schema in SCHEMAS.items()
    }


def assert_tables_equal(
    actual: Mapping[str, DataFrame], expected: Mapping[RowId, tuple]
) -> None:
    for name, df in actual.items():
        assert collect_multiset(df) == Counter(
            row for row_id, row in expected.items() if row_id[0] == name
        ), name
