"""Tests for keyed tables, the table store and scratch storage."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, raise_error

from reelmood import Store
from reelmood.runtime.scratch import get_scratch_root, staged
from reelmood.schemas import BIGINT, STRING, TableSpec, schema_of
from reelmood.sources.keyed_table import MIN_CHANGES_TO_COMPACT
from tests.effort import measured

PAIRS = TableSpec("pairs", ("key",), schema_of(key=STRING, value=BIGINT))


@pytest.fixture
def pairs(spark):
    return lambda values: spark.createDataFrame(
        list(values.items()), PAIRS.schema
    ).coalesce(1)


def content(table):
    rows = table.read().collect()
    assert len(rows) == len(dict(rows))
    return dict(rows)


def test_last_write_wins_per_key(store, pairs):
    table = store.table(PAIRS)
    assert content(table) == {}
    table.replace(pairs({"kept": 1, "nulled": 2, "gone": 3, None: 4}))
    table.upsert(pairs({"nulled": None, "new": 5, None: 6}))
    table.upsert(pairs({"gone": 0, "new": 7}), remove=col("value") == 0)
    assert content(table) == {"kept": 1, "nulled": None, "new": 7, None: 6}
    assert dict(
        table.read(only=pairs({None: 0, "gone": 0}).select("key")).collect()
    ) == {None: 6}
    table.replace(pairs({"only": 8}))
    assert content(table) == {"only": 8}


def test_large_table_read_avoids_shuffling_unchanged_rows(
    spark, store, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    table = store.table(
        TableSpec("texts", ("key",), schema_of(PAIRS.schema, text=STRING))
    )

    def make_rows(start, end, value):
        text_expr = "sha2(string(id), 512) || sha2(string(-id), 512) AS text"
        return spark.range(start, end).selectExpr(
            "string(id) AS key", f"{value} AS value", text_expr
        )

    table.replace(make_rows(0, 100_000, 1))
    table.upsert(make_rows(99_000, 101_000, 2))
    table.upsert(make_rows(100_500, 101_500, 3))
    with measured(spark, tmp_path) as metrics:
        counts = dict(table.read().groupBy("value").count().collect())
    assert counts == {1: 99_000, 2: 1_500, 3: 1_000}
    assert 0 < metrics.rows_shuffled < 20_000


@pytest.mark.parametrize(("first_write", "room"), [("replace", 64), ("upsert", 1)])
def test_prefiltered_read_returns_same_rows_regardless_of_broadcast_limit(
    spark, store, monkeypatch, first_write, room
):
    monkeypatch.setattr("reelmood.sources.keyed_table.MIN_BYTES_TO_SIFT", 0)
    monkeypatch.setattr("reelmood.sources.keyed_table.MAX_BROADCAST_BLOCKS", room)
    monkeypatch.setattr("reelmood.skew.keyed.MAX_FILTER_WORDS", room)
    table = store.table(PAIRS)
    keys = [None, "", *map(str, range(300))]
    expected = [(key, 1) for key in keys[:200] + keys[:20]]
    getattr(table, first_write)(spark.createDataFrame(expected, PAIRS.schema))
    for step in (2, 3, 5):
        changed_keys = keys[::step] + keys[:20:step]
        delete_prefix = str(step)
        rows = [(key, step) for key in changed_keys]
        table.upsert(
            spark.createDataFrame(rows, PAIRS.schema),
            col("key").startswith(delete_prefix),
        )
        expected = [row for row in expected if row[0] not in changed_keys]
        expected += [
            row for row in rows if not (row[0] or "").startswith(delete_prefix)
        ]
        assert Counter(map(tuple, table.read().collect())) == Counter(expected)


def test_key_lookup_reads_each_version_once(spark, store, tmp_path):
    table = store.table(PAIRS)
    keys = [None, None, "", "", *map(str, range(2_000))]
    for write, value, count in [(table.replace, 1, 2_004), (table.upsert, 2, 1_900)]:
        write(
            spark.createDataFrame([(key, value) for key in keys[:count]], PAIRS.schema)
        )
    table.upsert(
        spark.createDataFrame([("", 3), ("0", 0)], PAIRS.schema), col("value") == 0
    )
    lookup_keys = spark.createDataFrame([(key,) for key in keys[:-1]], "key STRING")
    with measured(spark, tmp_path) as metrics:
        actual = Counter(map(tuple, table.read(only=lookup_keys).collect()))
    numeric_key_rows = [(str(key), 2 if key < 1_896 else 1) for key in range(1, 1_999)]
    assert actual == Counter([(None, 2), (None, 2), ("", 3), *numeric_key_rows])
    assert metrics.rows_read == 2_004 + 1_900 + 2


def test_lookup_by_value_excludes_superseded_rows(store, pairs):
    table = store.table(PAIRS)
    table.replace(pairs({"left early": 1, "stayed": 1, "came": 2}))
    table.upsert(pairs({"left early": 2, "left late": 1, "came": 1}))
    table.upsert(pairs({"left late": 2}))
    matched_df = table.read(only=pairs({"any": 1}).select("value"))
    assert sorted(row.key for row in matched_df.collect()) == ["came", "stayed"]


def test_summary_and_export_share_filter_for_superseded_comments(
    spark, store, table, monkeypatch, tmp_path
):
    monkeypatch.setattr("reelmood.sources.keyed_table.MIN_BYTES_TO_SIFT", 0)

    def make_comments(video_id, *keys):
        rows = [
            {"comment_id": key, "video_id": video_id, "is_valid": 1} for key in keys
        ]
        return table("stored_comments", rows)

    store.seed(comments=make_comments("old", None, "kept", "kept", "moved", "moved"))
    store.comments.upsert(make_comments("new", None, "moved", "added"))
    staged_before = set(get_scratch_root(spark).names())
    with measured(spark, tmp_path) as metrics:
        store.publish()
    assert sum("bit_or(_bit#" in text for text in metrics.plan_texts) == 1
    assert set(get_scratch_root(spark).names()) == staged_before
    summarized = store.summary.read().select("video_id", "total_comments")
    exported = store.export(store.comments.spec).read().groupBy("video_id").count()
    assert (
        dict(summarized.collect()) == dict(exported.collect()) == {"old": 2, "new": 3}
    )


def test_failed_write_leaves_table_unchanged(store, pairs):
    table = store.table(PAIRS)
    table.replace(pairs({"a": 1}))
    failing = pairs({"a": 2}).withColumn(
        "value", raise_error("stopped halfway").cast("bigint")
    )
    for write in (table.replace, table.upsert):
        with pytest.raises(Exception, match="stopped halfway"):
            write(failing)
        assert content(table) == {"a": 1}
    table.upsert(pairs({"b": 3}))
    assert content(table) == {"a": 1, "b": 3}


def test_reads_have_snapshot_isolation(store, pairs):
    table = store.table(PAIRS)
    table.replace(pairs({"a": 1}))
    snapshot = table.read()
    table.replace(pairs({"a": 2}))
    assert dict(snapshot.collect()) == {"a": 1}


def test_step_reads_prior_state_and_writes_idempotently(store, pairs):
    store.table(PAIRS, step=1).upsert(pairs({"a": 1}))
    for _ in range(2):
        step_table = store.table(PAIRS, step=2)
        assert content(step_table) == {"a": 1}
        step_table.upsert(step_table.read().withColumn("value", col("value") + 1))
    assert content(store.table(PAIRS)) == {"a": 2}
    with pytest.raises(ValueError, match="past step 1"):
        store.table(PAIRS, step=1).upsert(pairs({"a": 0}))


def test_compaction_retains_versions_needed_for_replay(store, pairs):
    last_step = MIN_CHANGES_TO_COMPACT + 1
    for step in range(1, last_step + 1):
        store.table(PAIRS, step).upsert(pairs({"same": step, f"own{step}": step}))
    table = store.table(PAIRS)
    assert [version.kind for version in table.versions.current()] == ["full"]
    assert content(store.table(PAIRS, last_step))["same"] == last_step - 1
    assert store.superseded_paths() == []

    table.upsert(pairs({"same": 0}))
    assert content(table) == {"same": 0} | {
        f"own{step}": step for step in range(1, last_step + 1)
    }
    superseded = store.superseded_paths()
    assert len(superseded) == last_step - 1
    assert not {version.path for version in table.versions.current()} & set(superseded)


def test_create_tables_preserves_existing_rows(spark, store, table):
    store.seed(videos=table("stored_videos", [{"video_id": "first"}]))
    reopened = Store(spark, store.path)
    reopened.seed(videos=table("stored_videos", [{"video_id": "second"}]))
    reopened.create_tables()
    reopened.register_views()
    assert [
        row.video_id for row in spark.sql("SELECT video_id FROM videos").collect()
    ] == ["first"]
    (empty_version,) = reopened.summary.versions.current()
    assert spark.read.parquet(empty_version.path).schema == reopened.summary.spec.schema


def test_staged_data_is_written_to_checkpoint_dir_and_deleted_on_exit(spark):
    with staged(spark, spark.range(3)) as staged_df:
        staging_dir = Path(staged_df.inputFiles()[0].removeprefix("file://")).parent
        assert staging_dir.parent == Path(spark.conf.get("spark.checkpoint.dir"))
        assert staged_df.count() == 3
    assert not staging_dir.exists()
    assert staging_dir.parent.exists()


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(sparkContext=context, conf={}))
