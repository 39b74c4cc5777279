"""Apply upserts and deletes to a table, idempotently and in any order.

A *tracked* table records the last change applied to each row, and keeps deleted rows as
tombstones. A change is applied only if it is newer than the recorded one, so late-arriving and
duplicate changes are safe.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit, max_by, struct

CHANGE_KINDS = ("upsert", "delete")


def init_change_tracking(df: DataFrame) -> DataFrame:
    """Add the change-tracking columns, with every row marked as unchanged."""
    return df.withColumns(
        {
            "change_id": lit(None).cast("long"),
            "changed_at": lit(None).cast("timestamp_ntz"),
            "deleted": lit(False),
        }
    )


def live_rows(tracked: DataFrame) -> DataFrame:
    """Return the rows of a tracked table that are not deleted."""
    return tracked.filter(~col("deleted")).drop("deleted")


def distinct_upserts(changes: DataFrame) -> DataFrame:
    """Return all upserts, including superseded ones, deduplicated by ``change_id``."""
    return changes.filter(col("kind") == "upsert").dropDuplicates(["change_id"])


def unsupported_changes(changes: DataFrame) -> DataFrame:
    """Return the changes with an unsupported ``kind``, deduplicated by ``change_id``."""
    return changes.filter(~col("kind").isin(*CHANGE_KINDS)).dropDuplicates(
        ["change_id"]
    )


def compute_row_revisions(tracked: DataFrame, changes: DataFrame) -> DataFrame:
    """Return ``before`` (null if new) and ``after`` structs for each row that ``changes`` affect.

    Columns that are absent from ``changes`` keep their stored values.
    """
    supported = (
        changes.filter(col("kind").isin(*CHANGE_KINDS))
        .withColumn("deleted", col("kind") == "delete")
        .select(
            *(
                column
                for column in tracked.columns
                if column in {*changes.columns, "deleted"}
            )
        )
    )
    latest = supported.groupBy("row_id").agg(
        max_by(struct(*supported.columns), struct("changed_at", "change_id")).alias(
            "change"
        )
    )
    before, change = col("before"), col("change")
    after = struct(
        *(
            (change if c in supported.columns else before)[c].alias(c)
            for c in tracked.columns
        )
    )
    return (
        latest.join(
            tracked.select("row_id", struct("*").alias("before")), "row_id", "left"
        )
        .filter(
            before["change_id"].isNull()
            | (_change_version(change) > _change_version(before))
        )
        .select("before", after.alias("after"))
    )


def revision_counts() -> dict[str, Column]:
    """Return aggregate expressions that count inserts, updates and deletes in row revisions."""
    was_live = col("before.deleted").eqNullSafe(False)
    is_live = ~col("after.deleted")
    return {
        "inserted": count_if(~was_live & is_live),
        "updated": count_if(was_live & is_live),
        "deleted": count_if(was_live & ~is_live),
    }


def _change_version(row: Column) -> Column:
    return struct(
        row["changed_at"].alias("changed_at"), row["change_id"].alias("change_id")
    )
