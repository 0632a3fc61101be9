from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from faresight.errors import ConfigurationError, MissingTableError
from faresight.sources import scratch
from faresight.sources.folders import Folder
from faresight.sources.tables import AppendFolder, StoredTable
from tests.support import column


def test_table_stays_readable_after_interrupted_overwrite(spark, tmp_path, crash):
    table = StoredTable(spark, str(tmp_path), "the loader")
    with pytest.raises(MissingTableError, match="run the loader first"):
        table.read()
    version = table.overwrite(spark.range(3), {"top": F.max("id")}, {"by": "test"})
    assert (version.n_rows, version.metrics, version.notes) == (
        3,
        {"top": 2},
        {"by": "test"},
    )
    with crash(Folder, "move_to"), pytest.raises(OSError):
        table.overwrite(spark.range(10))
    assert table.current() == version
    table.overwrite(table.read().selectExpr("id + 5 AS id"))
    assert column(table.read(), "id") == [5, 6, 7]


def test_writer_deletes_only_its_own_versions(spark, tmp_path):
    StoredTable(spark, str(tmp_path)).overwrite(spark.range(1))
    table = StoredTable(spark, str(tmp_path), keep=1)
    for _ in range(2):
        table.overwrite(spark.range(1))
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "v000000001",
        "v000000003",
    ]


def test_append_is_idempotent_and_resolves_columns_by_name(spark, tmp_path, crash):
    folder = AppendFolder(spark, str(tmp_path))
    with crash(Folder, "move_to"), pytest.raises(OSError):
        folder.append(0, spark.range(100))
    assert folder.read("id bigint").isEmpty()
    assert folder.append(0, spark.range(2)) == {"n_rows": 2}
    assert folder.append(0, spark.range(2)) is None
    folder.append(1, spark.sql("SELECT 'new' AS note, 7L AS id"))
    assert dict(folder.read().select("id", "note").collect()) == {
        0: None,
        1: None,
        7: "new",
    }


def test_append_recovers_from_partial_commit_without_directory_rename(
    spark, tmp_path, monkeypatch
):
    folder = AppendFolder(spark, str(tmp_path))
    original_move = Folder.move_to
    completed_moves = []

    def fail_after_three_moves(source, target):
        assert source.is_file()
        if len(completed_moves) == 3:
            raise OSError("simulated crash")
        completed_moves.append(original_move(source, target))

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Folder, "move_to", fail_after_three_moves)
        folder.append(0, spark.range(40, numPartitions=4))
    assert column(folder.read(), "id") == list(range(20))
    folder.append(0, spark.range(40, numPartitions=3))
    assert column(spark.read.parquet(str(tmp_path)), "id") == list(range(40))


def test_intermediate_results_are_materialized_in_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files = scratch.materialize(spark.range(5)).inputFiles()
    assert files and all(checkpoint_dir in path for path in files)
    with scratch.materialized(spark.range(5)) as materialized_df:
        temp_file = Folder(spark, materialized_df.inputFiles()[0])
        assert materialized_df.count() == 5
    assert not temp_file.exists() and Folder(spark, files[0]).exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        scratch.session_folder(SimpleNamespace(sparkContext=context, conf={}))
