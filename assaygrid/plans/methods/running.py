"""Incrementally maintain the stored cooking-method summary from deltas."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from assaygrid.catalog import SUMMARY_FIELDS, SUM_COLUMNS
from assaygrid.operators.tallies import compact_tallies, tally, sum_tallies
from assaygrid.plans.core import sort_by_method
from assaygrid.sources.json_records import build_published_columns
from assaygrid.sources.outputs import OutputVersion

_METHOD_COLUMN = "cooking_method"


def update_summary(
    version: OutputVersion,
    added: DataFrame,
    removed: DataFrame,
    count_cols: Sequence[str] = ("item_count",),
) -> None:
    """Apply deltas to the stored ``tally``, then write ``averages`` and publish ``summary``.

    ``added`` and ``removed`` must contain ``cooking_method``, the ``count_cols`` and the three
    sum columns. Rows with a null method are ignored.
    """
    columns = [*count_cols, *SUM_COLUMNS]
    tally_df = tally(added, _METHOD_COLUMN, columns).union(
        tally(removed, _METHOD_COLUMN, columns, sign=-1)
    )
    if "tally" in version:
        tally_df = tally_df.union(version.read("tally"))
    version.replace(
        "tally", compact_tallies(tally_df.filter(isnotnull(_METHOD_COLUMN)))
    )
    rounded_counts = {name: F.round(name).cast("long") for name in count_cols}
    sums_df = sum_tallies(version.read("tally"), _METHOD_COLUMN, columns).withColumns(
        rounded_counts
    )
    means = (
        (col(name) / col("item_count")).alias(f"avg_{name}") for name in SUM_COLUMNS
    )
    version.replace("averages", sums_df.select(_METHOD_COLUMN, *count_cols, *means))
    summary_df = sort_by_method(version.read("averages"))
    version.publish("summary", summary_df, build_published_columns(SUMMARY_FIELDS))
