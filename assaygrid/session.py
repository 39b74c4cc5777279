"""Spark session defaults and configurable thresholds for broadcasting and splitting work."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

# IN filters with up to this many keys are pushed down and checked per key against Parquet page
# statistics.
MAX_IN_FILTER_KEYS = 500

_DEFAULT_SPARK_CONF = {
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_IN_FILTER_KEYS),
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


@dataclass(frozen=True)
class ConfigurableLimit:
    """A size limit that can be overridden in the Spark config.

    Limits affect query plans but do not change the results of exact computations.
    """

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in the session, or the default."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum size of data to broadcast to the executors.
MAX_BROADCAST_BYTES = ConfigurableLimit("spark.assaygrid.broadcastBytes", 64 * 2**20)
# Maximum rows per key before the key is treated as skewed and split.
MAX_ROWS_PER_KEY = ConfigurableLimit("spark.assaygrid.keyRows", 50_000)
# Number of vectors on each side of a block comparison.
MAX_VECTORS_PER_BLOCK = ConfigurableLimit("spark.assaygrid.blockVectors", 16_384)
# Maximum number of searches to run by brute force, each scanning its own group without an index.
MAX_DIRECT_SEARCHES = ConfigurableLimit("spark.assaygrid.directSearches", 256)


def build_session(
    app_name: str, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config; ``spark-submit`` supplies the master."""
    conf = {**_DEFAULT_SPARK_CONF, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
