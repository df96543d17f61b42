from collections import Counter
from types import SimpleNamespace

import pytest

from tabulens import runtime
from tabulens.runtime import (
    Lookup,
    collect_bounded,
    map_concurrently,
    get_checkpoint_dir,
)
from tabulens.session import temporary_settings
from tests.comparing import physical_plan


def test_small_lookup_is_broadcast(table):
    lookup = Lookup.of(table([(1, "a"), (2, "b")], "key int, note string"))
    joined_df = lookup.attach(table([[1], [1], [3]], "key int"), ["key"])
    assert joined_df.collect() == [(1, "a"), (1, "a")]
    assert lookup.is_small and "BroadcastHashJoin" in physical_plan(joined_df)


def test_large_lookup_handles_skewed_join_keys(table, monkeypatch):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_ROWS", 5)
    monkeypatch.setattr(runtime, "HOT_KEYS", 2)
    keys = [0] * 40 + list(range(25)) + [None]
    lookup = Lookup.of(
        table([(key, key * 10) for key in range(20)], "key int, tenfold int")
    )
    joined_df = lookup.attach(table(zip(keys), "key int"), ["key"])
    assert not lookup.is_small
    assert sorted(joined_df.collect()) == sorted(
        (k, k * 10) for k in keys if k in range(20)
    )


@pytest.mark.parametrize("measure", [Lookup.of, Lookup.stored])
@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_lookup_over_broadcast_byte_limit_matches_plain_join(
    table, monkeypatch, measure, how
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", 100)
    monkeypatch.setattr(runtime, "HOT_KEYS", 3)
    df = table(zip([0, 30, None] * 20 + list(range(25))), "key int")
    lookup_df = table([(key, "long" * 9) for key in range(20)], "key int, note string")
    lookup = measure(lookup_df)
    assert not lookup.is_small
    actual_df = lookup.attach(df, ["key"], how)
    expected_df = df.join(lookup_df, "key", how)
    assert Counter(actual_df.collect()) == Counter(expected_df.collect())


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


def test_map_concurrently_preserves_order_and_propagates_exceptions(spark):
    assert map_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, lambda n: 1 / n, [1, 0])


def _session_stub(master, settings):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings), checkpoint_dirs


def test_checkpoint_dir_is_read_from_session_config():
    session, checkpoint_dirs = _session_stub(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_checkpoint_dir(session)] == checkpoint_dirs == ["hdfs:///shared"]


def test_missing_checkpoint_dir_raises_on_cluster():
    session, _ = _session_stub("yarn", {})
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)


def test_temporary_settings_restores_original_config(spark):
    settings = {
        "spark.sql.shuffle.partitions": "17",
        "spark.sql.files.maxRecordsPerFile": "5",
    }
    original = {key: spark.conf.get(key) for key in settings}
    with temporary_settings(spark, settings):
        assert {key: spark.conf.get(key) for key in settings} == settings
    assert {key: spark.conf.get(key) for key in settings} == original


def test_inner_join_drops_hot_keys_missing_from_lookup(table):
    lookup = Lookup(table([(1, 10)], "key int, tenfold int"), is_small=False)
    joined_df = lookup.attach(table(zip([0] * 40 + [1]), "key int"), ["key"])
    assert physical_plan(joined_df).count("Join type: LeftSemi") == 1
    assert joined_df.collect() == [(1, 10)]
