"""Versioned outputs and the shared checkpoint and staging folder."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from assaygrid.sources import outputs
from assaygrid.sources.files import Folder
from assaygrid.sources.outputs import VersionedOutput
from assaygrid.sources.tables import create_local_df
from assaygrid.workspace import (
    ParquetStagingTable,
    checkpoint,
    checkpoint_with_size,
    instalments,
    get_shared_folder,
)
from tests.support import get_physical_plan, collect_sorted


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_local_df(spark, rows, "key string, value int")


def test_uncommitted_version_is_invisible_and_no_files_are_deleted(
    spark, pairs, tmp_path
):
    (tmp_path / "notes.txt").write_text("kept")
    with VersionedOutput(spark, tmp_path).new_version() as version:
        version.replace("table", pairs(("a", 1)))
    with pytest.raises(InterruptedError), VersionedOutput(
        spark, tmp_path
    ).new_version() as version:
        version.replace("table", pairs(("b", 2)))
        raise InterruptedError
    assert collect_sorted(VersionedOutput(spark, tmp_path).read("table")) == [("a", 1)]
    files_before = set(tmp_path.rglob("*"))
    with VersionedOutput(spark, tmp_path).new_version() as version:
        version.append("table", pairs(("c", 3)))
    assert collect_sorted(VersionedOutput(spark, tmp_path).read("table")) == [
        ("a", 1),
        ("c", 3),
    ]
    assert files_before < set(tmp_path.rglob("*"))
    assert VersionedOutput(spark, tmp_path).superseded() == [
        f"{tmp_path}/_versions/v000002"
    ]


def test_upserts_replace_all_rows_per_key_and_are_compacted(
    spark, pairs, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "_MAX_PATCHES", 2)
    output = VersionedOutput(spark, tmp_path)
    base_rows = [("a", 0), ("a", 1), ("b", 0), ("c", 0)]
    for rows in (
        base_rows,
        [("a", 2), ("b", 2)],
        [],
        [("b", 3), ("d", 3)],
        [("d", 4), ("d", 5)],
    ):
        with output.new_version() as version:
            version.upsert("table", pairs(*rows), ["key"])
    assert collect_sorted(output.read("table")) == [
        ("a", 2),
        ("b", 3),
        ("c", 0),
        ("d", 4),
        ("d", 5),
    ]
    assert len(output.paths("table")) == 2
    keys = pairs(("b", None), ("c", None), ("x", None)).select("key")
    assert collect_sorted(output.look_up("table", keys)) == [("b", 3), ("c", 0)]


def test_compaction_merges_small_appends_and_skips_large_ones(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(outputs, "_MAX_PATCHES", 3)
    output = VersionedOutput(spark, tmp_path)
    bounds = [0, 50, *range(100, 110)]
    for start, end in zip(bounds, bounds[1:]):
        with output.new_version() as version:
            version.append("table", spark.range(start, end))
        assert version.report["written"] == {"table": end - start}
    assert collect_sorted(output.read("table")) == collect_sorted(spark.range(109))
    assert len(output.paths("table")) <= 5 and "v000002" in output.paths("table")[1]


@pytest.mark.parametrize(
    ("count", "pushed"), [(3, "In(id, "), (900, "LessThanOrEqual(id,1899)")]
)
def test_lookups_use_predicate_pushdown(spark, tmp_path, count, pushed):
    with VersionedOutput(spark, tmp_path).new_version() as version:
        version.upsert("table", spark.range(5000), ["id"])
    keys = spark.range(1000, 1000 + count)
    matched_df = VersionedOutput(spark, tmp_path).look_up("table", keys)
    assert pushed in get_physical_plan(matched_df) and collect_sorted(
        matched_df
    ) == collect_sorted(keys)


def test_commit_does_not_list_previous_versions(spark, tmp_path, monkeypatch):
    for version_no in range(1, 5001):
        (tmp_path / "_versions" / f"v{version_no:06d}").mkdir(parents=True)
    output = VersionedOutput(spark, tmp_path)
    monkeypatch.setattr(Folder, "names", None)
    for _ in range(2):
        with output.new_version():
            pass
    assert (tmp_path / "_versions" / "v005002" / "_manifest.json").exists()


@pytest.mark.parametrize("moves_before_stop", [1, 2])
def test_published_path_is_stable_after_interrupted_publish(
    spark, pairs, tmp_path, monkeypatch, moves_before_stop
):
    def publish(*rows):
        with VersionedOutput(spark, tmp_path).new_version() as version:
            version.publish("table", pairs(*rows), ["key"])

    def failing_move(*args):
        if next(move_counter) == moves_before_stop:
            raise InterruptedError
        original_move(*args)

    publish(("a", 1), ("b", 1))
    original_move = Folder.move
    move_counter = iter(range(9))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", failing_move)
        publish(("c", 2))
    assert collect_sorted(VersionedOutput(spark, tmp_path).read("table")) == [("c",)]
    publish(("d", 3))
    assert collect_sorted(spark.read.json(f"{tmp_path}/table")) == [("d",)]
    assert collect_sorted(spark.read.json(str(tmp_path), recursiveFileLookup=True)) == [
        ("d",)
    ]
    superseded_dfs = [
        spark.read.json(f"{path}/table")
        for path in VersionedOutput(spark, tmp_path).superseded()
    ]
    assert [df.count() for df in superseded_dfs] == [2, 1]


def test_publish_refuses_to_overwrite_unmanaged_folder(spark, pairs, tmp_path):
    (tmp_path / "table").mkdir()
    with pytest.raises(FileExistsError), VersionedOutput(
        spark, tmp_path
    ).new_version() as version:
        version.publish("table", pairs(("a", 1)), ["key"])


def test_staging_table_retains_only_latest_write(spark):
    staging = ParquetStagingTable()
    shared_folder = Path(get_shared_folder(spark))
    paths_before = set(shared_folder.iterdir())
    df = spark.range(1)
    for _ in range(3):
        df = staging.pass_on(df.union(df))
    assert df.count() == 8 and len(set(shared_folder.iterdir()) - paths_before) == 1
    staging.release()
    assert set(shared_folder.iterdir()) == paths_before


def test_partition_values_round_trip(spark, pairs, tmp_path):
    rows = sorted((key, 1) for key in ["", "007", "a/b=c %20", "A", "a", " é"])
    with VersionedOutput(spark, tmp_path).new_version() as version:
        version.replace("table", pairs(*rows), partition_by=["key"])
    assert collect_sorted(VersionedOutput(spark, tmp_path).read("table")) == rows


def test_checkpoint_uses_configured_checkpoint_dir(spark):
    checkpointed_df = checkpoint(spark.range(3))
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert (
        any(Path(get_shared_folder(spark)).glob("*/rdd-*"))
        and checkpointed_df.count() == 3
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)


def test_size_estimate_includes_strings_and_arrays(spark):
    schema = "text string, vector array<double>, cells array<string>"
    rows = [("é" * 500, [0.0] * 125, ["x" * 1000]), (None, None, None)]
    assert 3000 <= checkpoint_with_size(create_local_df(spark, rows, schema))[1] <= 3100


def test_batches_contain_every_row_exactly_once(spark):
    batches = [collect_sorted(batch) for batch in instalments(spark.range(50), "id", 3)]
    assert all(batches) and sorted(sum(batches, [])) == [
        (row_id,) for row_id in range(50)
    ]
