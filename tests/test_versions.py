"""Tests for versioned outputs and the checkpoint location of intermediate results."""

import math
import random
import re
import shutil

import pytest
from pyspark.sql import functions as F

from liftcast.runtime import CHECKPOINT_SETTING, materialize, new_scratch_dir
from liftcast.sources import versions
from liftcast.sources.files import HadoopPath
from liftcast.sources.layers import BUCKET_ROWS_SETTING, Layer, select_retained_layers
from liftcast.sources.versions import (
    AppendLog,
    VersionNotFoundError,
    get_feature_store,
    session_table,
)
from tests.compare import get_query_plan, count_rows_on_disk, collect_tuples


@pytest.fixture
def store(spark, tmp_path):
    return get_feature_store(spark, tmp_path)


def test_reads_latest_committed_version_in_name_order(spark, store, tmp_path):
    store.publish(spark.range(2), "features_20250402_060000")
    store.publish(spark.range(1), "features_20250401_060000")
    spark.range(3).write.parquet(str(tmp_path / "features_20250403_060000"))
    assert store.version().name == "features_20250402_060000"
    assert store.read().count() == 2
    assert store.read("features_20250401_060000").count() == 1


def test_version_names_are_utc_timestamps_sorted_in_write_order(spark, store):
    names = [store.publish(spark.range(1)).name for _ in range(3)]
    assert names == sorted(set(names))
    assert all(re.fullmatch(r"features_\d{8}_\d{6}", name) for name in names)


def test_version_is_never_overwritten(spark, store):
    name = store.publish(spark.range(2)).name
    with pytest.raises(FileExistsError):
        store.publish(spark.range(5), name)
    with pytest.raises(ValueError, match="YYYYMMDD"):
        store.publish(spark.range(5), "../elsewhere")
    assert store.read().count() == 2


def test_failed_write_publishes_nothing(spark, store):
    failing_df = spark.range(4).select(
        F.assert_true(F.col("id") < 3, "staged failure").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="staged failure"):
        store.publish(failing_df)
    with pytest.raises(VersionNotFoundError):
        store.read()
    store.publish(spark.range(2))
    assert store.read().count() == 2


def test_publish_is_idempotent_per_run_id(spark, store):
    first_version = store.publish(spark.range(2), run_id="monday")
    store.publish(spark.range(3), run_id="tuesday")
    assert store.publish(spark.range(9), run_id="monday") == first_version
    assert [version.facts["rows"] for version in store.versions()] == [3, 2]


@pytest.mark.parametrize("bystanders", [0, 30])
def test_upsert_replaces_all_rows_for_matching_keys(spark, store, setting, bystanders):
    setting(BUCKET_ROWS_SETTING, 8)
    steps = [
        ({1: 2, 2: 1, 3: 1}, []),
        ({1: 1}, [2]),
        ({2: 3}, [2, 9]),
        ({}, [1]),
        ({4: 1}, [3]),
        ({1: 1}, []),
    ]
    steps[0][0].update(dict.fromkeys(range(10, 10 + bystanders), 1))
    expected = {}
    for step, (row_counts, deleted_keys) in enumerate(steps):
        rows_by_key = {
            key: [(key, step)] * row_count for key, row_count in row_counts.items()
        }
        updates_df = spark.createDataFrame(
            sum(rows_by_key.values(), []), "key long, step long"
        )
        deletes_df = spark.createDataFrame([(key,) for key in deleted_keys], "key long")
        assert store.upsert(
            updates_df, ["key"], f"step {step}", deletes_df
        ) == store.upsert(updates_df, ["key"], f"step {step}", deletes_df)
        expected = {
            key: rows for key, rows in expected.items() if key not in deleted_keys
        } | rows_by_key
        assert collect_tuples(store.read()) == sorted(sum(expected.values(), []))


@pytest.mark.parametrize("in_buckets", [True, False])
def test_small_upserts_do_not_rewrite_full_table(
    spark, store, tmp_path, setting, in_buckets
):
    setting(BUCKET_ROWS_SETTING, 100_000)
    base_df = spark.range(1_000_000).withColumn("step", F.lit(-1))
    if in_buckets:
        store.publish_bucketed(base_df, ["id"])
    else:
        store.publish(base_df)
    for step in range(10):
        store.upsert(
            spark.range(step, 1_000_000, 10_000).withColumn("step", F.lit(step)),
            ["id"],
            f"step {step}",
        )
    assert count_rows_on_disk(tmp_path) - 1_000_000 < 3 * 1_000
    assert collect_tuples(store.read().groupBy("step").count()) == [
        (-1, 999_000),
        *((step, 100) for step in range(10)),
    ]
    assert (store.read_near(spark.range(1)).count() < 100_000) == in_buckets


def test_compaction_bounds_layer_count_and_write_amplification():
    rng, layers, rows_ingested, rows_written = random.Random(1), [], 0, 0
    for _ in range(20_000):
        row_count = rng.choice([0, 1, 100, 10_000])
        retained_layers, rows_ingested = (
            select_retained_layers(layers, row_count),
            rows_ingested + row_count,
        )
        row_count += sum(layer.rows for layer in layers[len(retained_layers) :])
        layers, rows_written = [
            *retained_layers,
            Layer("", row_count, 1),
        ], rows_written + row_count
        assert len(layers) <= 1 + math.log2(1 + rows_ingested)
    assert rows_written < rows_ingested * math.log2(20_000)


def test_unbucketed_table_is_bucketed_after_repeated_upserts(spark, store, monkeypatch):
    monkeypatch.setattr(versions, "_CHANGES_BEFORE_BUCKETING", 1)
    store.publish(spark.range(1500))
    layers_per_version = [
        store.upsert(spark.range(key, key + 1), ["id"], str(key)).facts["layers"]
        for key in (7, 1500)
    ]
    assert [
        [layer["buckets"] for layer in layers] for layers in layers_per_version
    ] == [[0, 1], [4]]
    assert collect_tuples(store.read()) == [(key,) for key in range(1501)]


def test_updates_merge_with_latest_row_and_deletes_survive_compaction(spark, store):
    def add_amounts(run_id, amounts):
        def sum_by_key(existing_df, changes_df):
            return (
                existing_df.union(changes_df)
                .groupBy("key")
                .agg(F.sum("amount").alias("amount"))
            )

        changes_df = spark.createDataFrame(
            list(amounts.items()), "key long, amount long"
        )
        return store.update(
            changes_df, ["key"], sum_by_key, run_id, remove_if=F.col("amount") == 0
        )

    add_amounts("first", dict.fromkeys(range(50), 1))
    assert add_amounts("second", {0: -1, 1: 5}) == add_amounts("second", {0: -1, 1: 5})
    assert [
        layer["rows"] for layer in add_amounts("third", {1: 5, 2: -1}).facts["layers"]
    ] == [50, 3]
    add_amounts("fourth", {2: 7})
    assert collect_tuples(store.read()) == [
        (1, 11),
        (2, 7),
        *((key, 1) for key in range(3, 50)),
    ]


def test_externally_copied_snapshot_is_readable_only_with_its_layers(
    spark, store, tmp_path
):
    source_store = get_feature_store(spark, tmp_path / "other")
    store.publish(spark.range(1), "features_20250401_060000")
    base_version = source_store.publish_bucketed(spark.range(9), ["id"]).name
    incremental_version = source_store.upsert(spark.range(9, 10), ["id"], "change").name
    shutil.copytree(
        source_store.path_of(incremental_version), store.path_of(incremental_version)
    )
    with pytest.raises(FileNotFoundError, match="builds on it"):
        store.read()
    shutil.copytree(source_store.path_of(base_version), store.path_of(base_version))
    assert (
        store.read().count() == 10
        and store.publish(spark.range(1)).name > incremental_version
    )


def test_latest_and_run_versions_resolve_without_listing(spark, tmp_path, monkeypatch):
    store = session_table(spark, tmp_path)
    first_version = store.publish(spark.range(1), run_id="monday")
    with monkeypatch.context() as patch:
        patch.delattr(HadoopPath, "children")
        second_version = store.publish(spark.range(2), run_id="tuesday")
        assert (
            store.latest(),
            store.version_of_run("monday"),
            store.version_of_run("friday"),
        ) == (second_version, first_version, None)
    for hint_file in (tmp_path / "_hints" / store.kind).glob("[!.]*"):
        hint_file.write_text('["half')
    assert (store.latest(), store.version_of_run("monday")) == (
        second_version,
        first_version,
    )


def test_log_append_is_idempotent_per_run_id(spark, tmp_path):
    log = AppendLog(spark, tmp_path, "answers")
    log.append(spark.range(2), "first")
    second_version = log.append(spark.range(2, 5), "second")
    log.append(spark.range(2, 5), "second")
    assert collect_tuples(log.read()) == [(row_id,) for row_id in range(5)]
    assert log.added_by([second_version.name]).count() == 3


def test_intermediate_results_use_configured_checkpoint_directory(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    assert materialize(session.range(3)).count() == 3
    assert list(tmp_path.rglob("part-*")) and str(tmp_path) in new_scratch_dir(
        session, "anything"
    )


def test_read_after_small_upsert_does_not_shuffle_skewed_keys(spark, store, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    store.publish(spark.range(1000).withColumn("athlete_id", F.least("id", F.lit(2))))
    store.upsert(
        spark.range(-1, 0).withColumn("athlete_id", -F.col("id")),
        ["athlete_id"],
        "an edit",
    )
    assert "Exchange hashpartitioning" not in get_query_plan(store.read())
    assert collect_tuples(store.read()) == [
        (-1, 1),
        (0, 0),
        *((row_id, 2) for row_id in range(2, 1000)),
    ]
