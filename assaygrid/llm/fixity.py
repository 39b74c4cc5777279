"""Audit replicas of a WARC archive using Merkle trees.

Each replica is hashed once, in place, into a persisted tree. From the root down, the levels are
the archive, two levels of file buckets, the files, coarse and then fine offset ranges, and the
records. Nodes are keyed by path, so all replicas' trees have the same structure regardless of
corruption. An audit compares the roots and descends only into mismatched nodes: identical
replicas cost one row each, and the archives are never reread.
"""

import hashlib
from collections.abc import Generator, Iterable, Iterator, Mapping, Sequence
from functools import partial, reduce
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    get,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
)

from assaygrid.llm.warc import WARC_SUFFIX, Span, scan_spans
from assaygrid.operators.joins import plan_join
from assaygrid.operators.skew import repartition_for_fan_out
from assaygrid.sources.files import Folder
from assaygrid.sources.task_files import open_file
from assaygrid.workspace import checkpoint_with_size

_ROOT_LEVEL, _FILE_LEVEL, _RECORD_LEVEL = 0, 3, 6
# Records are bucketed by start offset into 16 MiB ranges, then into 64 KiB subranges.
_RANGE_BITS = (24, 16)
_NODES_PER_BATCH = 10_000

_NODE_DDL = "parent string, node string, digest binary, length bigint, record_id string"
_NODE_SCHEMA = pa.schema(
    {
        "level": pa.int32(),
        "parent": pa.string(),
        "node": pa.string(),
        "digest": pa.binary(),
        "length": pa.int64(),
        "record_id": pa.string(),
    }
)
_RECORD_PATH_PATTERN = r"(?s)^/../../(.*)/\d+/\d+/(\d+)$"


def build_merkle_tree(spark: SparkSession, archive: str, tree: str) -> None:
    """Hash every ``.warc.gz`` file under ``archive`` into a Merkle tree in the new folder ``tree``.

    Each task streams one file at a time. Zero-byte files are treated as missing, and an archive
    with no files produces an empty tree.
    """
    archive = Folder(spark, archive).qualified()
    files_df = spark.read.load(
        archive,
        "binaryFile",
        pathGlobFilter=f"*{WARC_SUFFIX}",
        recursiveFileLookup=True,
    )
    nodes_df = repartition_for_fan_out(files_df.select("path"), "path").mapInArrow(
        partial(_hash_files, f"{archive}/"), f"level int, {_NODE_DDL}"
    )
    nodes_df.write.partitionBy("level").parquet(tree)
    child_digests = sort_array(collect_list(concat("node", lit("="), F.hex("digest"))))
    for level in reversed(range(_ROOT_LEVEL, _FILE_LEVEL)):
        parents_df = (
            _read_level(spark, tree, level + 1)
            .groupBy("parent")
            .agg(unhex(sha2(array_join(child_digests, "\n"), 256)).alias("digest"))
            .select(col("parent").alias("node"), "digest")
            .withColumn("parent", regexp_replace("node", "/..$", ""))
        )
        parents_df.write.parquet(f"{tree}/level={level}")


def audit_replicas(spark: SparkSession, trees: Mapping[str, str]) -> DataFrame:
    """Compare the trees of two or more named replicas and return one row per fault, if any.

    Each row has the ``replica``, ``file``, ``offset`` and ``length`` of the fault, the expected
    ``record_id``, and a replica to ``repair_from``. The expected record is the valid record that
    most replicas have at that offset; ties go to the replica listed first. ``fault`` is one of:

    - ``damaged``: the bytes at the offset are not a valid record;
    - ``altered``: the record is valid but differs from the expected one;
    - ``missing``: nothing starts at the offset, because the file is absent, truncated, shifted,
      or corrupted from an earlier offset onward.

    Corruption that is byte-identical across all replicas causes no mismatch and is not reported.
    """
    if len(trees) < 2:
        raise ValueError("An audit needs at least two replicas")

    def read_level_from_replicas(level: int) -> DataFrame:
        replica_dfs = (
            _read_level(spark, tree, level).withColumn("replica_no", lit(replica_no))
            for replica_no, tree in enumerate(trees.values())
        )
        return reduce(DataFrame.union, replica_dfs)

    has_mismatch = (count("*") < len(trees)) | (F.min("digest") != F.max("digest"))
    nodes_df = read_level_from_replicas(_ROOT_LEVEL)
    for level in range(_ROOT_LEVEL + 1, _RECORD_LEVEL + 1):
        comparison_df = nodes_df.groupBy(col("node").alias("parent")).agg(
            has_mismatch.alias("differs")
        )
        mismatched_df, size = checkpoint_with_size(
            comparison_df.filter("differs").select("parent")
        )
        if not size:
            return _judge_records(nodes_df.limit(0), list(trees))
        children_df = read_level_from_replicas(level)
        nodes_df = plan_join(children_df, ["parent"], size).join(
            children_df, mismatched_df, "semi"
        )
    return _judge_records(nodes_df, list(trees))


def _read_level(spark: SparkSession, tree: str, level: int) -> DataFrame:
    nodes_df = spark.read.schema(f"{_NODE_DDL}, level int").parquet(tree)
    return nodes_df.filter(col("level") == level).drop("level")


def _hash_files(
    prefix: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for path in (path for batch in batches for path in batch["path"].to_pylist()):
        name = path.removeprefix(prefix)
        name_hash = hashlib.sha256(name.encode()).hexdigest()
        with open_file(path) as file:
            nodes = _build_subtree(
                _FILE_LEVEL,
                f"/{name_hash[:2]}/{name_hash[2:4]}",
                name,
                scan_spans(file),
            )
            for node_batch in batched(nodes, _NODES_PER_BATCH):
                yield pa.record_batch(list(zip(*node_batch)), schema=_NODE_SCHEMA)


def _build_subtree(
    level: int, parent: str, name: str | int, spans: Iterable[Span]
) -> Generator[tuple, None, bytes]:
    """Yield the nodes of a file or offset range in post-order, and return its digest."""
    node = f"{parent}/{name}"
    hasher = hashlib.sha256(bytes([level]))
    if level + 1 == _RECORD_LEVEL:
        for span in spans:
            hasher.update(span.offset.to_bytes(8) + span.digest)
            yield level + 1, node, f"{node}/{span.offset}", span.digest, span.length, span.record_id
    else:
        range_bits = _RANGE_BITS[level - _FILE_LEVEL]
        for range_index, range_spans in groupby(
            spans, lambda span: span.offset >> range_bits
        ):
            hasher.update(
                (yield from _build_subtree(level + 1, node, range_index, range_spans))
            )
    yield level, parent, node, hasher.digest(), None, None
    return hasher.digest()


def _judge_records(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    version = struct("replica_no", "digest", "length", "record_id")
    versions_df = records.groupBy("node").agg(
        sort_array(collect_list(version)).alias("versions")
    )
    valid_versions = F.filter("versions", lambda version: version.record_id.isNotNull())
    votes = transform(
        valid_versions,
        lambda a: F.size(F.filter(valid_versions, lambda b: a.digest == b.digest)),
    )
    majority_version = get(
        valid_versions, (array_position(votes, array_max(votes)) - 1).cast("int")
    )
    replica_names = lit(list(replicas))
    replica_version = get(
        F.filter("versions", lambda version: version.replica_no == col("pos")), 0
    )
    actual = col("found")
    expected = col("expected")
    fault_type = (
        when(actual.isNull(), when(expected.isNotNull(), "missing"))
        .when(actual.record_id.isNull(), "damaged")
        .when(actual.digest != expected.digest, "altered")
    )
    return (
        versions_df.select(
            "node",
            "versions",
            majority_version.alias("expected"),
            posexplode(replica_names),
        )
        .withColumn("found", replica_version)
        .select(
            col("col").alias("replica"),
            regexp_extract("node", _RECORD_PATH_PATTERN, 1).alias("file"),
            regexp_extract("node", _RECORD_PATH_PATTERN, 2)
            .cast("long")
            .alias("offset"),
            coalesce(actual.length, expected.length).alias("length"),
            fault_type.alias("fault"),
            expected.record_id.alias("record_id"),
            replica_names[expected.replica_no].alias("repair_from"),
        )
        .filter(col("fault").isNotNull())
    )
