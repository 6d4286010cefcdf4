"""Min-max scaling and standardization.

MLlib's scalers are not used because they map a constant column to 0.5, divide by the sample
standard deviation and cannot be fitted per group.
"""

import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.numbers import min_max_scale
from matchframe.functions.sql import double, to_int_flag, quote_columns, quoted
from matchframe.operators.cleaning import coerce_numeric, fill_zero
from matchframe.operators.columns import derive, derive_apart
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_lookup
from matchframe.schemas import SCALED_COLUMNS, Schema, to_ddl
from matchframe.sources import folders
from matchframe.sources.tables import create_small_dataframe, write_table

# Merging partial aggregates can give a constant column a standard deviation slightly above 0.
STATISTICS = {
    "count": "count({0})",
    "min": "min({0})",
    "max": "max({0})",
    "mean": "avg({0})",
    "std": "IF(min({0}) = max({0}), 0D, stddev_pop({0}))",
}


def column_statistics(
    df: DataFrame,
    columns: Sequence[str],
    statistics: Sequence[str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Return one row per group, with a column such as `pts_min` for each column and statistic.

    Supported statistics are `count`, `min`, `max`, `mean` and `std` (population standard
    deviation). All ignore nulls and are computed in a single pass.
    """
    aggregates = {
        f"{name}_{statistic}": STATISTICS[statistic].format(quoted(name))
        for name in columns
        for statistic in statistics
    }
    return aggregate(df, by, aggregates)


@dataclass(frozen=True)
class _Scaler:
    """Base class for scalers that fit two statistics per column and can be saved and applied to new data."""

    statistics: ClassVar[tuple[str, str]]
    fitted: Mapping[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Fit to numeric columns, ignoring nulls."""
        # Unpivot first: a few aggregates over one column compile to much faster code than dozens over a wide row.
        unpivoted_df = df.selectExpr(
            f"posexplode(CAST(array({quote_columns(columns)}) AS array<double>)) AS (slot, value)"
        )
        stats_by_index = {
            row.slot: row[1:]
            for row in column_statistics(
                unpivoted_df, ["value"], cls.statistics, ["slot"]
            ).collect()
        }
        return cls(
            {
                name: stats_by_index.get(index, (None, None))
                for index, name in enumerate(columns)
            }
        )

    @classmethod
    def fit_once(cls, df: DataFrame, columns: Sequence[str], path: str) -> Self:
        """Load a previously saved scaler, or fit and save one, so scaling is consistent across restarts."""
        spark = df.sparkSession
        if folders.is_committed(spark, path):
            return cls.load(spark, path)
        scaler = cls.fit(df, columns)
        scaler.save(spark, path)
        folders.commit(spark, path)
        return scaler

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        saved_stats = spark.read.schema(to_ddl(cls._layout())).parquet(path).collect()
        return cls({name: (first, second) for name, first, second in saved_stats})

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(self.as_table(spark), path)

    def as_table(self, spark: SparkSession) -> DataFrame:
        return create_small_dataframe(
            spark,
            [(name, *stats) for name, stats in self.fitted.items()],
            self._layout(),
        )

    def scaled(self, name: str) -> str:
        """Return the SQL expression that scales the given column."""
        raise NotImplementedError

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace every fitted column with its scaled value."""
        return derive(df, {name: self.scaled(name) for name in self.fitted})

    @classmethod
    def _layout(cls) -> Schema:
        return {"column_name": "string", **dict.fromkeys(cls.statistics, "double")}


class MinMaxScaler(_Scaler):
    """Maps the fitted minimum to 0 and the maximum to 1. Values outside the fitted range are not clipped."""

    statistics = ("min", "max")

    def scaled(self, name: str) -> str:
        return min_max_scale(quoted(name), *map(double, self.fitted[name]))

    def count_outside(self) -> str:
        """Return a SQL expression that counts the columns in a row that are outside their fitted range."""
        return " + ".join(
            to_int_flag(
                f"{quoted(name)} < {double(low)} OR {quoted(name)} > {double(high)}"
            )
            for name, (low, high) in self.fitted.items()
        )


class Standardizer(_Scaler):
    """Subtracts the fitted mean and divides by the population standard deviation. Nulls are preserved.

    A column that was constant during fitting carries no information and is scaled to 0.
    """

    statistics = ("mean", "std")

    def scaled(self, name: str) -> str:
        mean, stddev = self.fitted[name]
        if not stddev:
            return f"IF({quoted(name)} IS NULL, NULL, 0D)"
        return f"({quoted(name)} - {double(mean)}) / {double(stddev)}"

    def filled(self, name: str) -> str:
        """Like `scaled`, but impute nulls with the fitted mean."""
        return f"coalesce({self.scaled(name)}, 0D)"


def minmax_scale(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    keep_ranges: Sequence[str] = (),
) -> DataFrame:
    """Min-max scale each column, either globally or within each `by` group.

    Nulls are preserved, except that a constant column becomes 0 in every row. Columns that do not
    exist are skipped with a warning. For the columns in `keep_ranges`, the fitted range is added
    as `<name>_min` and `<name>_max`.
    """
    existing_cols = _filter_existing_columns(df, columns)
    return _scale(coerce_numeric(df, existing_cols), existing_cols, by, keep_ranges)


def normalize(
    df: DataFrame,
    columns: Sequence[str] = SCALED_COLUMNS,
    by: Sequence[str] = ("source",),
    keep_ranges: Sequence[str] = (),
) -> DataFrame:
    """Like `minmax_scale`, but fill missing values with 0 before computing the range.

    By default each source is scaled separately, so equal raw values can scale differently. Pass
    `by=()` to scale globally.
    """
    existing_cols = _filter_existing_columns(df, columns)
    return _scale(fill_zero(df, existing_cols), existing_cols, by, keep_ranges)


def _filter_existing_columns(df: DataFrame, columns: Sequence[str]) -> list[str]:
    existing_cols = set(df.columns)
    for name in columns:
        if name not in existing_cols:
            warnings.warn(f"There is no column {name!r} to scale", stacklevel=3)
    return [name for name in columns if name in existing_cols]


def _scale(
    df: DataFrame, columns: Sequence[str], by: Sequence[str], keep_ranges: Sequence[str]
) -> DataFrame:
    if not columns:
        return df
    range_cols = {
        f"{name}_{stat}": (name, index)
        for name in keep_ranges
        for index, stat in enumerate(["min", "max"])
    }
    if not by:
        scaler = MinMaxScaler.fit(df, columns)
        bounds = {
            alias: double(scaler.fitted[name][index])
            for alias, (name, index) in range_cols.items()
        }
        return derive(df, {name: scaler.scaled(name) for name in columns} | bounds)
    ranges_df = column_statistics(df, columns, ["min", "max"], by)
    scaled_df = derive_apart(
        join_lookup(df, ranges_df, by, nulls_match=True),
        {
            name: min_max_scale(*map(quoted, [name, f"{name}_min", f"{name}_max"]))
            for name in columns
        },
    )
    return scaled_df.selectExpr(*map(quoted, [*df.columns, *range_cols]))
