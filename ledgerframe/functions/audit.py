"""Audit columns for soft deletes: the deleted flag, user and timestamp."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

LIVE = 0
DELETED = 1


def audit_timestamp(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal, independent of time zone settings."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


@dataclass(frozen=True)
class AuditContext:
    """The user and timestamp of a run, and the names of the audit columns it writes.

    The timestamp is passed in rather than read from the clock, so it is identical across all
    tables and retries of a run. All predicates return false, never null, for null audit values.
    """

    user: str
    at: datetime
    flag_col: str = "deleted"
    user_col: str = "deleted_by"
    time_col: str = "deleted_at"

    @property
    def columns(self) -> tuple[str, str, str]:
        """The names of the flag, user and timestamp columns."""
        return self.flag_col, self.user_col, self.time_col

    def covers(self, df: DataFrame) -> bool:
        """Check whether ``df`` has all three audit columns."""
        return set(self.columns) <= set(df.columns)

    def is_live(self) -> Column:
        """Match active (not deleted) rows."""
        return col(self.flag_col).eqNullSafe(LIVE)

    def is_deleted(self) -> Column:
        """Match rows soft-deleted by any user."""
        return col(self.flag_col).eqNullSafe(DELETED)

    def is_marked(self) -> Column:
        """Match rows soft-deleted by this user, in this run or an earlier one."""
        return self.is_deleted() & col(self.user_col).eqNullSafe(self.user)

    def is_restored(self) -> Column:
        """Match rows restored by this user, in this run or an earlier one."""
        return self.is_live() & col(self.user_col).eqNullSafe(self.user)

    def time(self) -> Column:
        """Return the run timestamp as a literal column."""
        return audit_timestamp(self.at)

    def stamp(
        self,
        df: DataFrame,
        condition: Column,
        flag: int,
        timestamp: Column | None = None,
    ) -> DataFrame:
        """Set the audit columns where ``condition`` holds. ``timestamp`` defaults to the run's."""
        values = (
            lit(flag),
            lit(self.user),
            self.time() if timestamp is None else timestamp,
        )
        return df.withColumns(
            {
                name: when(condition, value.cast(df.schema[name].dataType)).otherwise(
                    col(name)
                )
                for name, value in zip(self.columns, values, strict=True)
            }
        )
