"""Versioned job output in which all tables written by a run are committed atomically.

Each run writes plain Parquet or JSON Lines to a new subfolder of ``_versions`` and commits by
creating ``_manifest.json`` there. The latest manifest lists the folders that make up each table
and holds the run's report. A failed run leaves no manifest, so readers continue to see the
previous version. Only one writer at a time is supported.

After the commit, a *published* table is moved to a fixed path, ``<folder>/<name>``, for consumers
that do not read manifests. The release it replaces is moved back to its own version subfolder.
Nothing is ever overwritten or deleted.
"""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit
from pyspark.sql.types import StructType

from assaygrid.operators.joins import join_lookup, filter_by_keys
from assaygrid.reporting import log_report
from assaygrid.sources.files import Folder
from assaygrid.workspace import checkpoint

_VERSIONS = "_versions"
_MANIFEST = "_manifest.json"
# Once a table has more than this many deltas, the newest and smallest are compacted into one.
_MAX_PATCHES = 8


class _ManifestReader:
    """Read access to the tables listed in a manifest."""

    def __init__(
        self, spark: SparkSession, folder: Folder, tables: dict, report: dict[str, Any]
    ):
        self.spark = spark
        self.folder = folder
        self.path = folder.path
        self.tables = tables
        self.report = report

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        """Return the folders containing a table's current files, oldest first."""
        if name not in self:
            raise LookupError(f"No finished run has written {name} to {self.path}")
        parts = self.tables[name]["parts"]
        is_at_published_path = "replaces" in self.tables[name] and not self.folder.has(
            parts[0]
        )
        return [
            f"{self.path}/{part}"
            for part in ([name] if is_at_published_path else parts)
        ]

    def read(self, name: str) -> DataFrame:
        """Read the current snapshot of a table, merging any upserts."""
        paths = self.paths(name)
        if "key" not in self.tables[name] or len(paths) == 1:
            return self._load(name, paths)
        return _get_latest_per_key(self._layers(name), self.tables[name]["key"])

    def look_up(self, name: str, keys_df: DataFrame) -> DataFrame:
        """Return the current rows matching the distinct keys in ``keys_df``.

        Intended for tables with few rows per key. Upserted tables are stored sorted by key, so a
        lookup of a few keys skips most of the data.
        """
        latest_layer = F.max("_layer").over(Window.partitionBy(*keys_df.columns))
        matched_df = filter_by_keys(self._layers(name), keys_df).withColumn(
            "_newest", latest_layer
        )
        return matched_df.filter("_layer = _newest").drop("_layer", "_newest")

    def _layers(self, name: str) -> DataFrame:
        """Return all stored rows with their ``_layer``: 0 for the base, then one per upsert."""
        paths = self.paths(name)
        layer_paths = (
            [[path] for path in paths] if "key" in self.tables[name] else [paths]
        )
        layer_dfs = (
            self._load(name, p).withColumn("_layer", lit(i))
            for i, p in enumerate(layer_paths)
        )
        return reduce(DataFrame.union, layer_dfs)

    def _load(self, name: str, paths: list[str]) -> DataFrame:
        metadata = self.tables[name]
        schema = StructType.fromJson(json.loads(metadata["schema"]))
        df = self.spark.read.load(paths, metadata["format"], schema)
        if not metadata["partition_by"]:
            return df
        # Spark moves partition columns to the end and reads empty partition values back as null.
        return df.select(*schema.names).fillna("", metadata["partition_by"])


class OutputVersion(_ManifestReader):
    """The staged writes of a single run. ``report`` tracks the rows written to each table."""

    def __init__(self, previous: _ManifestReader, name: str):
        super().__init__(
            previous.spark, previous.folder, dict(previous.tables), {"written": {}}
        )
        self._name = name

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Create or replace a Parquet table. Partition values must not be null."""
        self._write(name, rows, partition_by=partition_by)

    def append(self, name: str, rows: DataFrame, sort_by: Sequence[str] = ()) -> None:
        """Append rows to a Parquet table. ``sort_by`` sorts each file to speed up later lookups."""
        num_retained = self._parts_to_keep(name)
        compacted_sizes = (
            self.tables[name]["sizes"][num_retained:] if num_retained else []
        )
        if compacted_sizes:
            rows = self._load(name, self.paths(name)[num_retained:]).unionByName(rows)
        self._write(
            name, rows.sortWithinPartitions(*sort_by) if sort_by else rows, num_retained
        )
        self.report["written"][name] -= sum(compacted_sizes)

    def upsert(self, name: str, rows: DataFrame, key: Sequence[str]) -> None:
        """Replace all stored rows for each key in ``rows`` without rewriting the whole table."""
        num_retained = self._parts_to_keep(name)
        if num_retained and num_retained < (num_layers := len(self.paths(name))):
            updates_df = checkpoint(rows).withColumn("_layer", lit(num_layers))
            deltas_df = (
                self._layers(name)
                .filter(col("_layer") >= num_retained)
                .unionByName(updates_df)
            )
            rows = _get_latest_per_key(deltas_df, key)
        self._write(name, rows.sortWithinPartitions(*key), num_retained)
        self.tables[name]["key"] = list(key)

    def publish(
        self,
        name: str,
        rows: DataFrame,
        fields: Sequence[Column | str],
        file_format: str = "json",
    ) -> None:
        """Write a table in row order, to replace the release at ``<folder>/<name>`` after commit.

        JSON output is written as JSON Lines and includes null fields.
        """
        previous_part = (
            self.tables[name]["parts"][0]
            if "replaces" in self.tables.get(name, {})
            else None
        )
        if not previous_part and self.folder.has(name):
            raise FileExistsError(
                f"{self.path}/{name} exists, and no earlier run published it"
            )
        self._write(name, rows.select(*fields), file_format=file_format)
        self.tables[name]["replaces"] = previous_part

    def _parts_to_keep(self, name: str) -> int:
        """Return the number of leading parts to exclude from compaction.

        Compaction starts at the first delta that is no larger than all later ones combined, which
        keeps write amplification low.
        """
        sizes = self.tables[name]["sizes"] if name in self else []
        candidates = (
            i for i in range(1, len(sizes)) if sizes[i] <= sum(sizes[i + 1 :])
        )
        return next(candidates, len(sizes)) if len(sizes) > _MAX_PATCHES else len(sizes)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        num_retained: int = 0,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ) -> None:
        part = f"{_VERSIONS}/{self._name}/{name}"
        observation = Observation()
        writer = rows.observe(observation, count("*").alias("rows")).write.partitionBy(
            *partition_by
        )
        writer.save(f"{self.path}/{part}", file_format, ignoreNullFields=False)
        row_count = self.report["written"][name] = observation.get["rows"]
        previous = self.tables.get(name, {"parts": [], "sizes": []})
        parts = previous["parts"][:num_retained]
        sizes = previous["sizes"][:num_retained]
        if row_count or not parts:
            parts, sizes = [*parts, part], [*sizes, row_count]
        self.tables[name] = {
            "format": file_format,
            "schema": rows.schema.json(),
            "partition_by": list(partition_by),
            "parts": parts,
            "sizes": sizes,
        }


class VersionedOutput(_ManifestReader):
    """The tables and ``report`` of an output folder as of its latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, Folder(spark, path), {}, {})
        self._versions = Folder(spark, f"{self.path}/{_VERSIONS}")
        self._last_finished = 0
        self._last_used = self._catch_up()

    @contextmanager
    def new_version(self) -> Iterator[OutputVersion]:
        """Stage a run's writes and commit them if the block exits without an error.

        Existing versions are listed again only if another run has started since the last refresh.
        """
        if self._versions.has(_format_version_name(self._last_used + 1)):
            self._last_used = self._catch_up()
        self._put_in_place()
        name = _format_version_name(self._last_used + 1)
        version = OutputVersion(self, name)
        yield version
        manifest_json = json.dumps(
            {"report": version.report, "tables": version.tables}, indent=2
        )
        self._versions.create_text(f"{name}/{_MANIFEST}", manifest_json)
        self._last_finished = self._last_used = self._last_used + 1
        self.tables = version.tables
        self.report = log_report(f"{self._versions.path}/{name}", version.report)
        self._put_in_place()

    def superseded(self) -> list[str]:
        """Return older version folders that no table references, for a retention job to expire."""
        referenced = {
            part.split("/")[1]
            for table in self.tables.values()
            for part in table["parts"]
        }
        older_versions = {
            _format_version_name(n)
            for n in self._numbers_used()
            if n < self._last_finished
        }
        return sorted(
            f"{self._versions.path}/{name}" for name in older_versions - referenced
        )

    def _catch_up(self) -> int:
        """Load the latest manifest and return the highest version number, committed or not."""
        version_numbers = sorted(self._numbers_used(), reverse=True)
        for version_number in version_numbers:
            if self._versions.has(
                manifest_path := f"{_format_version_name(version_number)}/{_MANIFEST}"
            ):
                manifest = json.loads(self._versions.read_text(manifest_path))
                self.tables, self.report = manifest["tables"], manifest["report"]
                self._last_finished = version_number
                break
        return max(version_numbers, default=0)

    def _put_in_place(self) -> None:
        """Move published tables to their fixed paths. If interrupted, the next run resumes this."""
        for name, metadata in self.tables.items():
            if "replaces" in metadata and self.folder.has(metadata["parts"][0]):
                if metadata["replaces"] and self.folder.has(name):
                    self.folder.move(name, metadata["replaces"])
                self.folder.move(metadata["parts"][0], name)

    def _numbers_used(self) -> list[int]:
        return [
            int(name[1:])
            for name in self._versions.names()
            if re.fullmatch(r"v\d{6,}", name)
        ]


def _format_version_name(version_number: int) -> str:
    return f"v{version_number:06d}"


def _get_latest_per_key(layers_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key's rows from the latest layer containing it. Layer 0 is the large base."""
    latest_layer_df = (
        layers_df.filter(col("_layer") > 0)
        .groupBy(*key)
        .agg(F.max("_layer").alias("_newest"))
    )
    return (
        join_lookup(layers_df, latest_layer_df, key, "left")
        .filter(col("_layer") == coalesce("_newest", lit(0)))
        .drop("_layer", "_newest")
    )
