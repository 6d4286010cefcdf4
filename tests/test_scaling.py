"""Tests for the scalers against hand-computed expected values."""

import pytest

from matchframe.operators.scaling import (
    MinMaxScaler,
    Standardizer,
    minmax_scale,
    normalize,
)
from matchframe.sources.tables import create_small_dataframe


def make_values_df(spark, values):
    return create_small_dataframe(
        spark, enumerate(values), {"row_no": "bigint", "x": "double"}
    )


def collect_values(df):
    return [row.x for row in df.orderBy("row_no").collect()]


@pytest.mark.parametrize("by", [[], ["source"]])
@pytest.mark.parametrize(
    ("raw", "scaled"),
    [
        ([1, None, 3], [0, None, 1]),
        ([5, None, 5], [0, 0, 0]),
        ([None, None], [None, None]),
        ([], []),
    ],
)
def test_minmax_scale_preserves_nulls_unless_column_is_constant(spark, raw, scaled, by):
    df = make_values_df(spark, raw).selectExpr("*", "'a' AS source")
    assert collect_values(minmax_scale(df, ["x"], by)) == scaled


@pytest.mark.parametrize("by", [[], ["source"]])
def test_minmax_scale_does_not_overflow_on_extreme_range(spark, by):
    df = make_values_df(spark, [-1e308, 0, 1e308]).selectExpr("*", "'a' AS source")
    assert collect_values(minmax_scale(df, ["x"], by)) == [0, 0.5, 1]


def test_normalize_scales_each_source_independently(spark):
    values = [
        ("a", "10"),
        ("a", "20"),
        ("a", "x"),
        ("b", "100"),
        ("b", "300"),
        ("c", "7"),
        ("c", "7"),
    ]
    schema = {"row_no": "bigint", "source": "string", "x": "string"}
    df = create_small_dataframe(
        spark, [(i, *pair) for i, pair in enumerate(values)], schema
    )
    assert collect_values(normalize(df, ["x"])) == [0.5, 1, 0, 0, 1, 0, 0]
    assert collect_values(normalize(df, ["x"], by=[]))[2:5] == [0, 1 / 3, 1]


def test_minmax_scale_warns_and_skips_unknown_column(spark):
    with pytest.warns(UserWarning, match="no column 'height'"):
        result = minmax_scale(make_values_df(spark, [1, 3]), ["height"])
    assert result.columns == ["row_no", "x"]
    assert collect_values(result) == [1, 3]


@pytest.mark.parametrize(
    ("raw", "scaled"),
    [([1, None, 3], [-1, None, 1]), ([0.1] * 30 + [None], [0] * 30 + [None])],
)
def test_standardizer_uses_population_stddev(spark, raw, scaled):
    df = make_values_df(spark, raw).repartition(7)
    assert collect_values(Standardizer.fit(df, ["x"]).transform(df)) == scaled


def test_fit_once_reuses_saved_ranges_without_clipping(spark, tmp_path):
    MinMaxScaler.fit_once(
        make_values_df(spark, [10, 20]), ["x"], str(tmp_path / "ranges")
    )
    new_df = make_values_df(spark, [5, 15, 40])
    scaler = MinMaxScaler.fit_once(new_df, ["x"], str(tmp_path / "ranges"))
    assert collect_values(scaler.transform(new_df)) == [-0.5, 0.5, 3]
