"""Published tables and scratch storage, with a focus on recovery from interrupted writes."""

from types import SimpleNamespace

import pytest

from ledgercast.concurrency import run_concurrently
from ledgercast.sources.folders import Location, scratch_folder, scratch_scope
from ledgercast.sources.formats import CSV, PARQUET
from ledgercast.sources.published import PublishedTable, publish_csv
from tests.support import (
    fail_on_evaluation,
    list_files_by_partition,
    create_df,
    get_rewritten_partitions,
    table,
    collect_sorted_tuples,
)


def years(spark, *rows):
    return create_df(spark, "year int, note string", rows)


def read_raw_parquet(folder) -> list[tuple]:
    return collect_sorted_tuples(
        folder.spark.read.schema("note string, year int").parquet(folder.uri),
        "year",
        "note",
    )


def test_publish_overwrites_previous_output(spark, folder):
    publish_csv(years(spark, (1, "a"), (2, "b")), folder)
    published = publish_csv(years(spark, (3, "c")), folder)
    assert collect_sorted_tuples(published.read()) == [(3, "c")]
    for recursive in (False, True):
        assert collect_sorted_tuples(
            spark.read.csv(folder.uri, header=True, recursiveFileLookup=recursive)
        ) == [("3", "c")]
    superseded_df = spark.read.csv(
        published.superseded_folders(), header=True, recursiveFileLookup=True
    )
    assert collect_sorted_tuples(superseded_df) == [("1", "a"), ("2", "b")]


@pytest.mark.parametrize(
    "file_format", [PARQUET, CSV], ids=lambda file_format: file_format.name
)
def test_overwrites_and_clears_partitions_independently(spark, folder, file_format):
    published = PublishedTable(folder, file_format, ["year"]).replace(
        years(spark, (1, "a"), (2, "b"), (3, "c"))
    )
    files_before = list_files_by_partition(published)
    published.replace_partitions(years(spark, (2, "new")), clear=[(3,)])
    assert collect_sorted_tuples(published.read()) == [(1, "a"), (2, "new")]
    assert get_rewritten_partitions(files_before, published) == ["year=2", "year=3"]
    assert published.replace(years(spark)).read().isEmpty()


@pytest.mark.parametrize("partition_by", [[], ["year"]], ids=["whole", "by year"])
def test_commit_interrupted_at_any_step_recovers_on_next_access(
    spark, folder, monkeypatch, partition_by
):
    original_move = Location.move_to
    old_df, new_df = (
        years(spark, (1, note), (2, note)).repartition(2) for note in ("old", "new")
    )
    for max_moves in range(1, 7):
        published, moves = (
            PublishedTable(folder / str(max_moves), partition_by=partition_by).replace(
                old_df
            ),
            [],
        )

        def move_or_fail(source, target):
            moves.append(target)
            if len(moves) > max_moves:
                raise OSError("stopped for the test")
            original_move(source, target)

        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="stopped for the test"
        ):
            patch.setattr(Location, "move_to", move_or_fail)
            published.replace(new_df, run="second")
        assert not (published.folder / "_SUCCESS").exists() or read_raw_parquet(
            published.folder
        ) == collect_sorted_tuples(old_df)
        assert published.properties() == {"run": "second"}
        assert (published.folder / "_SUCCESS").exists() and read_raw_parquet(
            published.folder
        ) == [(1, "new"), (2, "new")]


def test_failed_write_leaves_table_unchanged(spark, folder):
    published = PublishedTable(folder, partition_by=["year"]).replace(
        years(spark, (1, "a")), run="first"
    )
    with pytest.raises(Exception, match="stopped for the test"):
        published.replace(fail_on_evaluation(years(spark, (1, "lost"))), run="second")
    with pytest.raises(TypeError):
        published.replace(
            years(spark, (1, "written but never published")),
            run={"no manifest can hold a set"},
        )
    assert (collect_sorted_tuples(published.read()), published.properties()) == (
        [(1, "a")],
        {"run": "first"},
    )
    assert collect_sorted_tuples(published.replace(years(spark, (1, "b"))).read()) == [
        (1, "b")
    ]


def test_reading_unpublished_table_raises(folder):
    with pytest.raises(FileNotFoundError, match="nothing is published"):
        PublishedTable(folder).read()


def test_scratch_folder_is_under_checkpoint_dir(spark):
    assert scratch_folder(spark, "test").uri.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = scratch_folder(spark, "test")
    with scratch_scope():
        scoped_folders = [
            scratch_folder(spark, "test"),
            *run_concurrently(spark, lambda: scratch_folder(spark, "test")),
        ]
    assert [folder.exists() for folder in (unscoped_folder, *scoped_folders)] == [
        True,
        False,
        False,
    ]


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_folder_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(session, "test")
