"""Categorical encodings.

Two dictionaries are supported, matching the two ways the detectors encode
categoricals:

* **frequency index**: values numbered from 0 by row count descending, ties
  by value ascending (what a string indexer does); one-hot then drops the
  last index, so m values give m - 1 indicators.
* **value dictionary**: distinct values numbered from 0 in ascending byte
  order; one-hot keeps all m indicators.

Dictionaries are computed with one shuffle over (column, value) pairs that
are already combined map-side, so a hot value costs one row per partition.
Their values are sorted and numbered by ranges, so no task holds a whole column.
They are then brought to the driver: they are part of the model, and a row's
encoded vector is as long as they are. An encoding is a single expression
whatever the number of values, so plans stay small.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farpoint.operators.numbering import number_rows
from farpoint.workspace import ArtifactStore


def _long_form(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value) rows for the listed string columns, nulls dropped."""
    stack = ", ".join(f"'{c}', `{c}`" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {stack}) as (column, value)")
    return long.where(F.col("value").isNotNull())


def _numbered(values: DataFrame, order: list[str], descending: tuple[str, ...] = ()) -> DataFrame:
    """``values`` with ``idx``, the place of each among those of its column."""
    store = ArtifactStore(values.sparkSession, "category_numbers")
    placed = number_rows(values, order, store, "values", ("column",), to="idx", descending=descending)
    return placed.withColumn("idx", F.col("idx").cast("int")).drop("total")


def frequency_index(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, count, idx): idx by count descending, then value."""
    return _numbered(_long_form(df, columns).groupBy("column", "value").count(), ["count", "value"], ("count",))


def value_dictionary(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column, value, idx): distinct values numbered in ascending byte order."""
    return _numbered(_long_form(df, columns).distinct(), ["value"])


DICTIONARY_SCHEMA = T.StructType([
    T.StructField("column", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("idx", T.IntegerType()),
])


@dataclass
class CategoryEncoder:
    """Fitted one-hot encoder for several string columns.

    ``values[c]`` lists the values of column ``c`` in index order. With
    ``drop_last`` the last value has no indicator (all zeros). A value not in
    the dictionary also encodes as all zeros.
    """

    columns: list[str]
    values: dict[str, list[str]] = field(default_factory=dict)
    drop_last: bool = True

    @classmethod
    def from_dictionary(cls, dictionary: DataFrame, columns: list[str],
                        drop_last: bool) -> "CategoryEncoder":
        rows = dictionary.select("column", "value", "idx").collect()
        values: dict[str, list[str]] = {c: [] for c in columns}
        for r in sorted(rows, key=lambda r: (r["column"], r["idx"])):
            values[r["column"]].append(r["value"])
        return cls(list(columns), values, drop_last)

    @classmethod
    def fit_frequency(cls, df: DataFrame, columns: list[str], drop_last: bool = True):
        return cls.from_dictionary(frequency_index(df, columns), columns, drop_last)

    @classmethod
    def fit_values(cls, df: DataFrame, columns: list[str], drop_last: bool = False):
        return cls.from_dictionary(value_dictionary(df, columns), columns, drop_last)

    def width(self, column: str) -> int:
        m = len(self.values[column])
        return max(m - 1, 0) if self.drop_last else m

    def names(self, column: str) -> list[str]:
        vals = self.values[column]
        return [f"{column}={v}" for v in vals[: self.width(column)]]

    def vector(self, column: str, source=None):
        """The indicator array of ``column``: 1.0 at the value's index, 0.0 elsewhere."""
        x, width = F.col(column) if source is None else source, self.width(column)
        zero = F.lit(0.0)
        # One literal holds all values; the optimizer parses it once.
        values = F.from_json(F.lit(json.dumps(self.values[column])), "array<string>")
        at = F.coalesce(F.array_position(values, x), F.lit(0)).cast("int")
        return F.when(at.between(1, width), F.concat(
            F.array_repeat(zero, at - 1), F.array(F.lit(1.0)), F.array_repeat(zero, F.lit(width) - at),
        )).otherwise(F.array_repeat(zero, width))

    def unseen(self, df: DataFrame) -> DataFrame:
        """(column, value): values of ``df`` that are not in the dictionary."""
        known = self.to_df(df.sparkSession).select("column", "value")
        return _long_form(df, self.columns).distinct().join(known, ["column", "value"], "left_anti")

    def to_df(self, spark: SparkSession) -> DataFrame:
        rows = [{"column": c, "value": v, "idx": i}
                for c in self.columns for i, v in enumerate(self.values[c])]
        return spark.createDataFrame(rows, DICTIONARY_SCHEMA)

    @classmethod
    def from_written(cls, df: DataFrame, columns: list[str], drop_last: bool):
        return cls.from_dictionary(df, columns, drop_last)
