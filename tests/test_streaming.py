"""Streaming tests that restart each query after adding late or duplicate rows."""

import os
import uuid
from datetime import UTC, date, datetime

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabulens.plans.explanation import prediction_cards
from tabulens.plans.features import wafer_pruning
from tabulens.session import temporary_settings
from tabulens.streaming import daily_metrics
from tabulens.streaming.daily_metrics import track_daily_metrics
from tabulens.streaming.daily_metrics_sql import DAILY_METRICS
from tabulens.streaming.sensor_ingest import (
    ingest_arriving_lines,
    read_quarantined_lines,
)
from tabulens.streaming.wafers import clean_arriving_wafers, explain_arriving_wafers
from tests.comparing import assert_same_rows, rows_by_key, run_sql


def write_input_batch(input_dir, rows):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(pa.table(rows), input_dir / f"{uuid.uuid4()}.parquet")


def run_in_two_batches(source_path, input_dir, run_stream):
    table = pq.read_table(source_path)
    write_input_batch(input_dir, table.slice(0, table.num_rows // 2))
    run_stream()
    write_input_batch(input_dir, table.slice(table.num_rows // 2))
    return run_stream()


@pytest.mark.parametrize("max_delay", [None, "2 days"])
def test_ingest_deduplicates_and_joins_lines_in_any_arrival_order(
    spark, tmp_path, max_delay
):
    sensors_dir, labels_dir, output_dir = (
        tmp_path / name for name in ("sensors", "labels", "output")
    )

    def run_stream():
        paths = map(str, (sensors_dir, labels_dir, output_dir))
        units_df = ingest_arriving_lines(spark, *paths, max_delay=max_delay)
        return {
            line_no: (row.label, row.readings[0])
            for line_no, row in rows_by_key(units_df, "line_no").items()
        }

    # Synthetic export lines, including some malformed ones.
    first_sensor_batch = {
        "line_no": [1, 2, 4],
        "station": ["a"] * 3,
        "line": ["10", "20", " "],
    }
    write_input_batch(sensors_dir, first_sensor_batch)
    write_input_batch(labels_dir, {"line_no": [1, 3, 5], "line": ["1", "-1", "?"]})
    assert run_stream() == {1: (1, 10)}

    write_input_batch(sensors_dir, first_sensor_batch)
    write_input_batch(
        sensors_dir, {"line_no": [3, 5], "station": ["a"] * 2, "line": ["30", "50"]}
    )
    write_input_batch(
        labels_dir, {"line_no": [1, 2, 2, 4, 5], "line": ["1", "-1", "-1", "1", "?"]}
    )
    assert run_stream() == {1: (1, 10), 2: (0, 20), 3: (0, 30)}
    quarantined_rows = sorted(read_quarantined_lines(spark, str(output_dir)).collect())
    assert quarantined_rows == [
        (4, "empty_sensor_line", " "),
        (5, "unknown_verdict", "?"),
    ]


def test_lines_older_than_max_delay_are_evicted_from_join_state(spark, tmp_path):
    sensors_dir, labels_dir, output_dir = (
        tmp_path / name for name in ("sensors", "labels", "output")
    )
    for input_dir, columns in (
        (sensors_dir, {"station": ["a"], "line": ["10"]}),
        (labels_dir, {"line": ["1"]}),
    ):
        input_dir.mkdir()
        for day in (10, 20):
            pq.write_table(
                pa.table({"line_no": [day], **columns}), input_dir / f"{day}.parquet"
            )
            os.utime(input_dir / f"{day}.parquet", (86_400 * day,) * 2)
    units_df = ingest_arriving_lines(
        spark, str(sensors_dir), str(labels_dir), str(output_dir), 1, "2 days"
    )
    assert set(rows_by_key(units_df, "line_no")) == {10, 20}
    state_reader = spark.read.format("statestore").option("joinSide", "left")
    operators_df = spark.read.format("state-metadata").load(
        str(output_dir / "progress" / "lines")
    )
    join_operator_id = (
        operators_df.where("operatorName = 'symmetricHashJoin'").first().operatorId
    )
    state_df = state_reader.option("operatorId", join_operator_id).load(
        str(output_dir / "progress" / "lines")
    )
    assert state_df.select("value.line_no").collect() == [(20,)]


def test_daily_metrics_match_sql_in_non_utc_time_zone(spark, data_dir, tmp_path):
    scores_dir = tmp_path / "scores"
    output_dir = str(tmp_path / "output")
    with temporary_settings(spark, {"spark.sql.session.timeZone": "Pacific/Auckland"}):
        metrics_df = run_in_two_batches(
            f"{data_dir}/holdout_scores.parquet",
            scores_dir,
            lambda: track_daily_metrics(spark, str(scores_dir), data_dir, output_dir),
        )
    assert_same_rows(metrics_df.toArrow(), run_sql(DAILY_METRICS, data_dir))


def test_batch_retry_after_post_write_failure_is_idempotent(
    spark, tmp_path, monkeypatch
):
    scores_dir = tmp_path / "scores"
    output_dir = tmp_path / "output"
    pq.write_table(
        pa.table({"model": ["m"], "threshold": [0.5]}), tmp_path / "candidates.parquet"
    )

    def write_scores(days_by_id):
        scores_pdf = pd.DataFrame(
            {"score_id": list(days_by_id), "model": "m", "prob": 0.9}
        )
        scores_pdf["label"] = np.int32(1)
        timestamps = [datetime(2025, 3, day, tzinfo=UTC) for day in days_by_id.values()]
        write_input_batch(
            scores_dir,
            pa.table(scores_pdf).append_column("scored_at", pa.array(timestamps)),
        )

    def run_stream():
        metrics_df = track_daily_metrics(
            spark, str(scores_dir), str(tmp_path), str(output_dir)
        )
        return {row.day: row.tp for row in metrics_df.collect()}

    def list_second_day_files():
        return set((output_dir / "daily_metrics.parquet" / "day=2025-03-02").iterdir())

    def write_then_fail(
        totals_df, path, original_write=daily_metrics._replace_changed_days
    ):
        original_write(totals_df, path)
        raise RuntimeError("stopped on purpose")

    write_scores({1: 1, 2: 2})
    assert run_stream() == {date(2025, 3, 1): 1, date(2025, 3, 2): 1}
    original_files = list_second_day_files()
    write_scores({1: 1, 3: 1})
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(daily_metrics, "_replace_changed_days", write_then_fail)
        run_stream()
    assert run_stream() == {date(2025, 3, 1): 2, date(2025, 3, 2): 1}
    assert list_second_day_files() == original_files


def test_streaming_wafer_cleaning_uses_saved_preprocessing_state(
    spark, data_dir, tmp_path
):
    source_path = f"{data_dir}/wafers.parquet"
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    pruning_rows = wafer_pruning(spark, data_dir, output_dir).collect()
    actual = run_in_two_batches(
        source_path,
        input_dir,
        lambda: clean_arriving_wafers(spark, str(input_dir), output_dir, output_dir),
    )
    actual = actual.toPandas().sort_values("wafer_id")

    raw = pd.read_parquet(source_path).sort_values("wafer_id")
    labeled = raw[raw["label"].notna()].filter(like="sensor_")
    usable = labeled.loc[:, (labeled.isna().mean() <= 0.5) & (labeled.nunique() > 1)]
    imputed = usable.fillna(usable.median())
    feature_cols = imputed.columns[
        ~np.tril(imputed.corr().abs() > 0.95, -1).any(axis=1)
    ]
    scaled = (
        raw[feature_cols].fillna(usable.median()) - imputed[feature_cols].mean()
    ) / imputed[feature_cols].std(ddof=0)
    assert [row.feature for row in pruning_rows if row.verdict == "kept"] == list(
        feature_cols
    )
    assert np.stack(actual["z"]) == pytest.approx(scaled.to_numpy(), abs=1e-7)
    assert actual["n_filled"].tolist() == raw[feature_cols].isna().sum(axis=1).tolist()


def test_streaming_wafer_explanations_match_batch(spark, data_dir, tmp_path):
    source_path = f"{data_dir}/wafers.parquet"
    input_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    explanations_df = run_in_two_batches(
        source_path,
        input_dir,
        lambda: explain_arriving_wafers(spark, str(input_dir), data_dir, output_dir),
    )
    explanations_by_id = rows_by_key(explanations_df, "wafer_id")
    assert len(explanations_by_id) == pq.read_metadata(source_path).num_rows
    for card in prediction_cards(spark, data_dir).collect():
        row = explanations_by_id[card.wafer_id]
        assert (row.prob, row.attributions) == (card.prob, card.attributions)
        assert row.predicted == (card.predicted == "Fail")
        assert row.top_feature == f"sensor_{np.argmax(card.attributions)}"
