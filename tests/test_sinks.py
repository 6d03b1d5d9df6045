"""Tests for keyed tables and output sinks, including injected write failures."""

from __future__ import annotations

import itertools
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from tallyhouse import filesystem
from tallyhouse.session import ScratchTable, materialize, new_scratch_path
from tallyhouse.sinks.batch_log import BatchLog
from tallyhouse.sinks.delivery import write_table, write_tables
from tallyhouse.sinks.keyed_table import NO_VERSION, KeyedTable
from tallyhouse.sinks.publish import (
    clean_for_spreadsheet,
    publish_counts,
    publish_tables,
)
from tests.helpers import make_df, get_scanned_ranges, rows, sorted_rows

KEY_VALUE_SCHEMA = "k string, v bigint"


@pytest.fixture
def pairs(spark):
    return lambda **values: make_df(spark, list(values.items()), KEY_VALUE_SCHEMA)


@pytest.fixture
def failing(spark):
    """Return a DataFrame that raises an error when its last partition is computed."""
    value = when(col("id") < 3, col("id")).otherwise(raise_error("disk on fire"))
    return spark.range(0, 4, 1, 4).select(
        col("id").cast("string").alias("k"), value.alias("v")
    )


@pytest.fixture
def stored(spark, tmp_path):
    return KeyedTable(
        spark,
        str(tmp_path),
        StructType.fromDDL(KEY_VALUE_SCHEMA),
        ["k"],
        settle_after=3,
    )


def test_upserts_and_deletes_across_compaction(stored, pairs, tmp_path):
    assert (stored.version, rows(stored.read())) == (NO_VERSION, [])
    expected, history = {}, []
    for changes in (
        {"a": 1, "b": 2},
        {"a": 0},
        {"a": 3, "c": 4},
        {"b": 0, "z": 0},
        {"c": 5},
    ):
        stored.upsert(pairs(**changes), delete=col("v") == 0)
        expected = {key: value for key, value in (expected | changes).items() if value}
        history.append(sorted(expected.items()))
    assert [sorted_rows(stored.read(version)) for version in range(5)] == history
    assert sorted_rows(stored.upserted_since(1)) == [("a", 3), ("c", 5)]
    assert [folder.name for folder in tmp_path.glob("*-ranges")] == ["00000002-ranges"]


@pytest.mark.parametrize("copied", [True, False])
def test_small_change_reads_and_rewrites_only_affected_ranges(
    spark, pairs, tmp_path, copied
):
    expected = {"a1": 1, "a2": 2, "b1": 3, "c1": 4, "d1": 5, "Junk/": 6}
    schema = StructType.fromDDL(KEY_VALUE_SCHEMA)
    source_df = pairs(**expected)
    keyed_table = KeyedTable(
        spark, str(tmp_path), schema, ["k"], source_df, range_digits=1, settle_after=2
    )
    if copied:
        keyed_table.snapshot()
    keyed_table.add(pairs(a1=10, e1=7))
    keyed_table.upsert(pairs(b1=0), delete=lit(True))
    rewritten_ranges = sorted(
        folder.name[-1] for folder in tmp_path.glob("*-ranges/id_range=*")
    )
    assert rewritten_ranges == ["a", "b", "e"]

    keyed_table.upsert(pairs(a2=20))
    del expected["b1"]
    assert dict(rows(keyed_table.read())) == expected | {"a1": 11, "a2": 20, "e1": 7}
    matched_df = keyed_table.lookup(pairs(a2=0, b1=0, c1=0, f1=0).select("k"))
    assert dict(rows(matched_df)) == {"a2": 20, "c1": 4}
    assert get_scanned_ranges(matched_df) == {"a", "b"} | ({"c"} if copied else set())
    assert rows(keyed_table.lookup(source_df.select("k").filter("v = 6"))) == [
        ("Junk/", 6)
    ]
    assert rows(keyed_table.lookup(pairs().select("k"))) == []


def test_batch_replayed_after_compaction_overwrites_its_version(stored, pairs):
    for version, value in ((0, 1), (1, 1), (2, 5), (2, 1)):
        stored.add(pairs(a=value), version=version)
    assert rows(stored.read()) == [("a", 3)]


def test_failed_write_leaves_table_unchanged(stored, pairs, failing):
    stored.upsert(pairs(a=1))
    with pytest.raises(SparkRuntimeException, match="disk on fire"):
        stored.upsert(failing)
    assert (stored.version, rows(stored.read())) == (0, [("a", 1)])
    stored.upsert(pairs(b=2))
    assert sorted_rows(stored.read()) == [("a", 1), ("b", 2)]


def test_add_is_idempotent_per_version(stored, pairs):
    stored.add(pairs(a=1), version=0)
    stored.add(pairs(a=10, b=5), version=1)
    stored.add(pairs(a=10, b=5), version=1)
    assert sorted_rows(stored.read()) == [("a", 11), ("b", 5)]
    with pytest.raises(ValueError, match="already past"):
        stored.add(pairs(a=1), version=0)


def test_sync_writes_only_changed_rows_within_scope(stored, pairs):
    stored.replace(pairs(same=1, changed=2, gone=3, elsewhere=4))
    scope = pairs(same=0, changed=0, gone=0, new=0).select("k")
    stored.sync(pairs(same=1, changed=None, new=5), scope)
    assert dict(rows(stored.read())) == {
        "same": 1,
        "changed": None,
        "new": 5,
        "elsewhere": 4,
    }
    assert dict(rows(stored.upserted_since(0))) == {"changed": None, "new": 5}


def test_replayed_batch_is_logged_once(spark, pairs, tmp_path):
    log = BatchLog(
        spark, str(tmp_path / "log"), StructType.fromDDL(KEY_VALUE_SCHEMA), "v"
    )
    assert rows(log.read()) == []
    for batch_id in (0, 1, 1):
        log.append(pairs(a=batch_id), batch_id)
    assert sorted_rows(log.read()) == [("a", 0), ("a", 1)]
    assert rows(log.read(before=1)) == [("a", 0)]


@pytest.mark.parametrize("fmt", ["parquet", "orc", "json", "csv"])
def test_publish_leaves_no_stale_rows_and_counts_cells(spark, pairs, tmp_path, fmt):
    root = str(tmp_path)
    publish_tables(
        spark, {"one": pairs(a=1, b=2), "two": pairs(c=3)}, root, "tabs", fmt
    )
    published = publish_tables(
        spark, {"one": pairs(z=9), "two": pairs()}, root, "tabs", fmt
    )
    assert [rows(tab.table.read()) for tab in published] == [[("z", 9)], []]
    counts = publish_counts(spark, published)
    assert rows(counts) == [("tabs", "one", 1, 2, 4), ("tabs", "two", 0, 2, 2)]


def test_publish_is_atomic(spark, pairs, failing, tmp_path):
    [previous] = publish_tables(spark, {"one": pairs(a=1)}, str(tmp_path), "tabs")
    with pytest.raises(SparkRuntimeException, match="disk on fire"):
        publish_tables(
            spark, {"one": pairs(b=2), "two": failing}, str(tmp_path), "tabs"
        )
    assert rows(previous.table.read()) == [("a", 1)]
    assert [folder.name for folder in (tmp_path / "published/tabs").iterdir()] == [
        "one"
    ]
    assert not list((tmp_path / "_staging").iterdir())


@pytest.mark.parametrize("failing_move", range(4))
@pytest.mark.parametrize("error, value", [(OSError, 1), (SystemExit, 2)])
def test_interrupted_commit_is_rolled_back_or_completed(
    spark, pairs, tmp_path, monkeypatch, failing_move, error, value
):
    """An error restores the previous tables. After a crash, the next write completes the commit."""
    write_tables({"one": pairs(a=1), "two": pairs(a=1)}, str(tmp_path))
    original_move = filesystem.move
    call_counter = itertools.count()

    def flaky_move(*args):
        if next(call_counter) == failing_move:
            raise error
        original_move(*args)

    monkeypatch.setattr(filesystem, "move", flaky_move)
    with pytest.raises(error):
        write_tables({"one": pairs(a=2), "two": pairs(a=2)}, str(tmp_path))
    write_table(pairs(), str(tmp_path), "unrelated")
    for name in ("one", "two"):
        assert rows(
            spark.read.schema(KEY_VALUE_SCHEMA).parquet(str(tmp_path / name))
        ) == [("a", value)]
    assert not list((tmp_path / "_staging").rglob("*.parquet"))


def test_overwrite_backs_up_existing_files(pairs, tmp_path):
    (tmp_path / "report").mkdir()
    (tmp_path / "report/notes.txt").write_text("not ours")
    assert rows(write_table(pairs(a=1), str(tmp_path), "report").read()) == [("a", 1)]
    [backup_file] = tmp_path.glob("_replaced/*/report/notes.txt")
    assert backup_file.read_text() == "not ours"


def test_publish_rejects_names_differing_only_by_case(spark, pairs, tmp_path):
    with pytest.raises(ValueError, match="differ only by case"):
        publish_tables(spark, {"tab": pairs(), "Tab": pairs()}, str(tmp_path), "tabs")


def test_clean_for_spreadsheet(spark):
    raw_df = make_df(
        spark,
        [("A", "007", "1e3", 3), ("B", "nan", "1,5", None)],
        "name_x string, code string, price string, warning int",
    )
    assert rows(clean_for_spreadsheet(raw_df, {"price"})) == [
        ("007", 1000, "3"),
        ("", None, ""),
    ]


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir", "")
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(f"{shared_dir}/tallyhouse-" in file for file in files)


def test_scratch_table_deletes_files_on_exit(spark):
    with ScratchTable(spark.range(3)) as scratch_df:
        files = scratch_df.inputFiles()
        assert scratch_df.count() == 3
    assert not any(filesystem.exists(spark, file) for file in files)


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_scratch_path_requires_shared_directory_on_cluster(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="all executors share"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "stage")
