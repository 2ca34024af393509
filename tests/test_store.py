import random
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallywatch.sources import buckets
from tallywatch.sources.scratch import (
    CHECKPOINT_DIR,
    Scratch,
    materialize,
    get_shared_root,
)
from tests.helpers import assert_rows, buckets_read, make_df, reopen_store, setting


def make_key_value_df(spark, *rows: tuple):
    return make_df(spark, rows, "key string, value int")


def test_commits_are_atomic_and_readers_are_isolated(spark, store):
    store.publish("a", make_key_value_df(spark, ("x", 1)))
    store.upsert("a", make_key_value_df(spark, ("x", 2)), ["key"])
    store.write("b", make_key_value_df(spark, ("y", 3)))
    store.progress["step"] = 1

    before_commit = reopen_store(store)
    assert (before_commit.tables, before_commit.progress) == (["a"], {})
    store.commit()
    after_commit = reopen_store(store)
    assert (after_commit.tables, after_commit.progress) == (["a", "b"], {"step": 1})
    assert_rows(before_commit.read("a"), [("x", 1)])
    assert_rows(after_commit.read("a"), [("x", 2)])


def test_upserts_match_reference_dict_across_compactions(spark, store, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_PATCHES", 3)
    rng, keys, expected = random.Random(5), [None, "", "a", "b", "c"], {}
    for step in range(9):
        deleted_keys = rng.sample(keys, 2)
        updates = {key: [step] * rng.choice([1, 2]) for key in rng.sample(keys, 2)}
        rows = [(key, value) for key, values in updates.items() for value in values]
        deletes = make_key_value_df(spark, *((key, 0) for key in deleted_keys))
        assert_rows(
            store.upsert("t", make_key_value_df(spark, *rows), ["key"], deletes), rows
        )
        expected |= dict.fromkeys(deleted_keys, []) | updates
        assert_rows(
            store.read("t"), [(k, v) for k, values in expected.items() for v in values]
        )
    store.commit()
    in_use = {Path(file).parents[1].name for file in store.read("t").inputFiles()}
    superseded = {Path(path).name for path in store.superseded_paths()}
    assert (
        superseded
        == {run.name for run in Path(store.path, "t").iterdir()} - in_use
        != set()
    )


def test_small_patches_are_compacted_without_rewriting_base_files(spark, store):
    df = spark.range(200_000).selectExpr("string(id) AS key", "hash(id) AS value")
    base_files = set(store.upsert("t", df, ["key"]).inputFiles())
    with buckets_read() as scanned_buckets:
        for step in range(buckets.MAX_PATCHES + 1):
            store.upsert("t", make_key_value_df(spark, ("7", step)), ["key"])
        matched = store.read(
            "t", matching=make_key_value_df(spark, ("7", 0)).select("key")
        )
    assert_rows(matched, [("7", buckets.MAX_PATCHES)])
    assert len(scanned_buckets["t"]) == 1
    files = set(store.read("t").inputFiles())
    assert (
        base_files <= files
        and len(files - base_files) == 2
        and store.read("t").count() == 200_000
    )


def test_bucket_count_grows_with_table_size(spark, store, monkeypatch):
    monkeypatch.setattr(buckets, "MAX_PATCHES", 2)
    monkeypatch.setattr(buckets, "MAX_BUCKET_BYTES", 100)
    for step in range(4):
        store.append(
            "t",
            make_key_value_df(spark, *((str(key), step) for key in range(40))),
            ["key"],
        )
    with buckets_read() as scanned_buckets:
        assert store.read("t").count() == 4 * 40
    assert len(scanned_buckets["t"]) > 16
    assert_rows(
        store.read("t", make_key_value_df(spark, ("7", 0)).select("key")),
        [("7", n) for n in range(4)],
    )


def test_conflicting_commit_is_rejected(spark, store):
    concurrent_writer = reopen_store(store)
    store.publish("t", make_key_value_df(spark, ("mine", 1)))
    with pytest.raises(FileExistsError):
        concurrent_writer.publish("t", make_key_value_df(spark, ("theirs", 2)))
    assert_rows(reopen_store(store).read("t"), [("mine", 1)])


def test_overwrite_retains_old_files_and_lists_superseded_paths(spark, store):
    store.publish("t", make_key_value_df(spark, ("old", 1)))
    old_dir = store.folder("t")
    store.publish("t", make_key_value_df(spark, ("new", 2)))
    store.write("t", make_key_value_df(spark, ("still being written", 3)))
    assert Path(old_dir).is_dir()
    first_commit = f"{store.path}/_commits/0000000001.json"
    assert store.superseded_paths() == [f"file:{first_commit}", f"file:{old_dir}"]


def test_missing_table_error_includes_table_name(store):
    with pytest.raises(LookupError, match="no table named absent"):
        store.read("absent")


def test_scratch_uses_checkpoint_dir_and_cleans_up_only_its_own_files(spark, tmp_path):
    get_shared_root(spark)
    (tmp_path / "other job").mkdir()
    with (
        setting(spark, "spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false"),
        setting(spark, CHECKPOINT_DIR, str(tmp_path)),
        Scratch(spark) as scratch,
    ):
        materialized = materialize(scratch.materialize(spark.range(3)))
        assert len(list(tmp_path.glob("tallywatch-*"))) == 2
    assert len(list(tmp_path.glob("tallywatch-*"))) == 1
    assert (tmp_path / "other job").is_dir() and materialized.count() == 3


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
