"""Streaming jobs that process measurement corrections."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, isnotnull, stddev_samp
from pyspark.sql.streaming import StreamingQuery

from assaygrid.operators.changes import distinct_upserts
from assaygrid.operators.joins import join_lookup
from assaygrid.plans.core import read_items, with_sums
from assaygrid.plans.corrections.table import MergeOnReadTable
from assaygrid.plans.items.agreement import MIN_DEVIATION, MIN_PEERS, OUTLIER_ZSCORE
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import read_table, create_local_df
from assaygrid.streaming.runner import replay_table, start_job
from assaygrid.workspace import new_output_path

_ITEM_KEY = ["specification"]
_ALERT_SCHEMA = (
    "change_id bigint, row_id bigint, specification string, total double,"
    " baseline_rows bigint, zscore double"
)


def apply_arriving_corrections(
    changes: DataFrame, table: MergeOnReadTable, interval: str | None = None
) -> StreamingQuery:
    """Merge each micro-batch of changes into the table, quarantining changes of unknown kinds."""
    return start_job(changes, table.output.path, table.merge, interval)


def alert_on_outliers(
    changes: DataFrame,
    items: DataFrame,
    output_folder: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``alerts`` each upsert whose total is a z-score outlier for its item.

    The ``baselines`` are computed from ``items`` and saved on the first run, so scores stay
    consistent across restarts. Only alerts are deduplicated across batches, since tracking every
    change would require unbounded state.
    """
    output = VersionedOutput(changes.sparkSession, output_folder)
    if "baselines" not in output:
        with output.new_version() as version:
            version.upsert("baselines", _compute_baselines(items), _ITEM_KEY)
            version.replace("alerts", create_local_df(output.spark, [], _ALERT_SCHEMA))

    def write_batch(batch_df: DataFrame) -> None:
        upserts = distinct_upserts(batch_df).drop("kind")
        baselines = output.look_up("baselines", batch_df.select(*_ITEM_KEY).distinct())
        zscore = (col("total") - col("mean")) / col("deviation")
        alerts = (
            join_lookup(upserts, baselines, _ITEM_KEY)
            .select(*upserts.columns, "baseline_rows", zscore.alias("zscore"))
            .filter(F.abs("zscore") > OUTLIER_ZSCORE)
        )
        existing_alerts = output.look_up("alerts", upserts.select("change_id"))
        with output.new_version() as version:
            version.append(
                "alerts",
                alerts.join(existing_alerts, "change_id", "anti"),
                ["change_id"],
            )

    totals = with_sums(changes).select(
        "change_id", "kind", "row_id", "specification", "total"
    )
    return start_job(totals, output_folder, write_batch, interval)


def _compute_baselines(items: DataFrame) -> DataFrame:
    return (
        items.filter(isnotnull("specification"))
        .groupBy(*_ITEM_KEY)
        .agg(
            count("*").alias("baseline_rows"),
            avg("total").alias("mean"),
            stddev_samp("total").alias("deviation"),
        )
        .filter(
            (col("baseline_rows") >= MIN_PEERS) & (col("deviation") > MIN_DEVIATION)
        )
    )


def stream_apply_corrections(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all corrections as a stream and return the merged rows with their totals."""
    measurements = read_table(spark, sf_dir, "measurements")
    table = MergeOnReadTable(measurements, new_output_path(spark, "live-rows"))
    job = partial(apply_arriving_corrections, table=table)
    replay_table(spark, sf_dir, "measurement_changes", job)
    return with_sums(table.rows()).select(
        "row_id", "change_id", "food", "specification", "total"
    )


def stream_zscore_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay all corrections as a stream and return the resulting outlier alerts."""
    output_folder = new_output_path(spark, "live-alerts")
    job = partial(
        alert_on_outliers, items=read_items(spark, sf_dir), output_folder=output_folder
    )
    replay_table(spark, sf_dir, "measurement_changes", job)
    return VersionedOutput(spark, output_folder).read("alerts")
