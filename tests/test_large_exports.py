"""Tests for file splitting and compression of large CSV exports."""

from matchframe import settings
from matchframe.plans.scaling.scalers import normalize_box_scores
from matchframe.plans.training import saved
from matchframe.sources.csv_exports import read_csv_columns
from matchframe.sources.tables import read_table
from tests.helpers import session_settings, collect_sorted_tuples


def count_rows_per_file(export_dir):
    return [
        len(path.read_bytes().splitlines()) - 1 for path in export_dir.glob("*.csv")
    ]


def test_saved_model_trains_on_export_with_max_rows_per_file(spark, tiny_dir, tmp_path):
    with session_settings(spark, {settings.CSV_FILE_ROWS.key: 500}):
        predictions = saved.predict_with_saved_model(
            spark, tiny_dir, str(tmp_path)
        ).collect()
    assert max(count_rows_per_file(tmp_path / "normalized_csv")) == 500
    assert predictions and all(
        abs(row.prediction - row.trained_prediction) < 1e-9 for row in predictions
    )


def test_training_reads_all_rows_of_multi_file_export(spark, tiny_dir, tmp_path):
    with session_settings(spark, {settings.CSV_FILE_ROWS.key: 200}):
        result_df = saved.train_from_export(spark, tiny_dir, str(tmp_path))
    assert len(count_rows_per_file(tmp_path / "normalized_csv")) > 10
    assert collect_sorted_tuples(result_df.select("row_no")) == collect_sorted_tuples(
        read_table(spark, tiny_dir, "box_scores").select("row_no")
    )


def test_large_normalized_export_is_compressed_losslessly(spark, tiny_dir, tmp_path):
    with session_settings(spark, {settings.PLAIN_CSV_ROWS.key: 1000}):
        normalized_df = normalize_box_scores(spark, tiny_dir, str(tmp_path))
    assert {path.suffix for path in tmp_path.glob("normalized_csv/part-*")} == {".gz"}
    numeric_schema = {
        name: data_type
        for name, data_type in normalized_df.dtypes
        if data_type != "string"
    }
    exported_df = read_csv_columns(spark, f"{tmp_path}/normalized_csv", numeric_schema)
    assert collect_sorted_tuples(exported_df) == collect_sorted_tuples(
        normalized_df.select(*numeric_schema)
    )
