"""Materialised cooking-method summary, updated incrementally from changed rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from assaygrid.catalog import SUM_COLUMNS
from assaygrid.operators.changes import live_rows
from assaygrid.plans.core import with_cooking_method, with_sums
from assaygrid.plans.corrections.table import MergeOnReadTable
from assaygrid.plans.methods.running import update_summary
from assaygrid.reporting import JobResult
from assaygrid.sources.tables import read_table, read_vocabulary
from assaygrid.workspace import new_output_path


class IncrementalSummary:
    """Counts and sums per cooking method, persisted alongside each row's contribution.

    ``measurements`` initialises the summary on first use of the output folder and is ignored
    afterwards.
    """

    def __init__(
        self, measurements: DataFrame, vocabulary: Sequence[str], output_folder: str
    ):
        self._vocabulary = vocabulary
        contributions = self._prepare(measurements).select(
            "row_id", "cooking_method", *SUM_COLUMNS
        )
        self._table = MergeOnReadTable(contributions, output_folder)
        self.output = self._table.output
        if "tally" not in self.output:
            with self.output.new_version() as version:
                initial_df = _with_item_count(self._table.rows())
                update_summary(version, added=initial_df, removed=initial_df.limit(0))

    def apply(self, changes: DataFrame) -> JobResult:
        """Merge corrections, publish the new ``summary`` and return a before/after comparison."""
        before = self.output.read("averages")
        with self.output.new_version() as version:
            revisions = self._table.merge_within(version, self._prepare(changes))
            added_df = _with_item_count(live_rows(revisions.select("after.*")))
            update_summary(
                version,
                added_df,
                _with_item_count(live_rows(revisions.select("before.*"))),
            )
        return JobResult(
            _compare_summaries(before, self.output.read("averages")), version.report
        )

    def _prepare(self, df: DataFrame) -> DataFrame:
        return with_cooking_method(with_sums(df), self._vocabulary)


def _with_item_count(df: DataFrame) -> DataFrame:
    return df.withColumn("item_count", lit(1))


def _compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    before = before.alias("before")
    after = after.alias("after")
    sides = ("before", "after")
    return before.join(after, "cooking_method", "full").select(
        "cooking_method",
        *(
            coalesce(f"{side}.item_count", lit(0)).alias(f"count_{side}")
            for side in sides
        ),
        *(col(f"{side}.avg_total").alias(f"avg_total_{side}") for side in sides),
    )


def refresh_summary_from_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each cooking method's row count and average total before and after all corrections."""
    measurements = read_table(spark, sf_dir, "measurements")
    output_folder = new_output_path(spark, "corrected-summary")
    summary = IncrementalSummary(
        measurements, read_vocabulary(spark, sf_dir), output_folder
    )
    return summary.apply(read_table(spark, sf_dir, "measurement_changes")).rows
