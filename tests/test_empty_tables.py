"""Tests that every job handles empty input tables."""

import pytest

from matchframe.catalog import JOBS
from matchframe.schemas import INPUT_TABLE_SCHEMAS
from tests.helpers import submit_selected_jobs, write_tables

# Jobs whose output row count does not depend on the input data.
FIXED_ROW_COUNTS = {
    "feature_moments": 19,
    "feature_importance": 19,
    "feature_drift": 19,
    "mean_squared_error": 1,
    "train_regressor": 1345,
    "train_regressor_full_batch": 1345,
    "stream_train_regressor": 1345,
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    data_dir = write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(INPUT_TABLE_SCHEMAS, [])
    )
    return submit_selected_jobs(request, lambda job: job(spark, data_dir).collect())


@pytest.mark.parametrize("job", JOBS.values())
def test_empty_input_returns_expected_row_count(results, job):
    assert len(results[job].result()) == FIXED_ROW_COUNTS.get(job.__name__, 0)
