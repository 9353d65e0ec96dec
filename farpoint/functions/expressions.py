"""Column expressions shared by the jobs.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction, and an
# optional exponent. Words such as NaN or Infinity and markers such as "?" or
# "n/a" do not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# A whole number with an optional sign; leading zeros are allowed.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_trailing_cr(c: str | Column) -> Column:
    """Remove one carriage return at the very end of a line."""
    return F.regexp_replace(col(c), r"\r\z", "")


def is_blank(c: str | Column) -> Column:
    """True for a line that is empty after trimming spaces."""
    return F.trim(col(c)) == F.lit("")


def parse_double(c: str | Column) -> Column:
    """Parse a finite decimal number (spaces around it allowed), else null.

    Text that overflows to infinity, such as 1e999, is not finite and gives
    null as well.
    """
    text = F.trim(col(c))
    value = text.try_cast("double")
    return F.when(text.rlike(NUMBER_PATTERN) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_int(c: str | Column, kind: str = "int") -> Column:
    """Parse a whole number that fits ``kind`` (int or bigint), else null."""
    text = F.trim(col(c))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(kind))


def label_key(c: str | Column) -> Column:
    """Connection label key: trimmed of white space, one trailing dot removed."""
    trimmed = F.regexp_replace(col(c), r"^\s+|\s+$", "")
    return F.regexp_replace(trimmed, r"\.\z", "")


def normalise_category(c: str | Column) -> Column:
    """Categorical value as the encoders use it: trimmed and lower-cased."""
    return F.lower(F.trim(col(c)))




def all_present(columns: Sequence[str], float_columns: Sequence[str] = ()) -> Column:
    """Every listed column is non-null and every float column is not NaN."""
    cond = F.lit(True)
    floats = set(float_columns)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
        if name in floats:
            cond = cond & ~F.isnan(F.col(name))
    return cond


def double_array(columns: Sequence[str | Column]) -> Column:
    """Assemble columns into one array<double>, in the given order."""
    return F.array(*[col(c).cast("double") for c in columns])


def assemble(df, columns: Sequence[str]) -> Column:
    """Concatenate numeric, array and MLlib vector columns into one array<double>.

    Columns keep their order; an array or vector column contributes all of
    its entries in place.
    """
    from pyspark.ml.functions import vector_to_array
    from pyspark.ml.linalg import VectorUDT
    from pyspark.sql import types as T

    parts = []
    for name in columns:
        kind = df.schema[name].dataType
        if isinstance(kind, VectorUDT):
            parts.append(vector_to_array(F.col(name)))
        elif isinstance(kind, T.ArrayType):
            parts.append(F.col(name).cast("array<double>"))
        else:
            parts.append(F.array(F.col(name).cast("double")))
    return F.concat(*parts) if len(parts) > 1 else parts[0]




def uniform_hash(seed: int, *keys: str | Column) -> Column:
    """A value in [0, 1) that depends only on the seed and the key columns.

    It is the same under any partitioning or ordering of the rows, which is
    what makes hash sampling repeatable.
    """
    h = F.xxhash64(F.lit(int(seed)), *[col(k) for k in keys])
    bits53 = h.bitwiseAND(F.lit((1 << 53) - 1))
    return bits53.cast("double") / F.lit(float(1 << 53))


def plain_decimal(c: str | Column) -> Column:
    """Format a double as a decimal string that parses back to the same double.

    Trailing zeros of the fraction are dropped, so 520.0 gives ``520`` and
    0.25 gives ``0.25``. Only values too large or too small for a decimal of
    38 digits keep E notation.
    """
    def exact(scale: int) -> Column:
        number = col(c).cast("string").try_cast(f"decimal(38,{scale})")
        return F.when(number.cast("double") == col(c), number.cast("string"))

    fraction = F.regexp_replace(F.regexp_replace(exact(18), r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.coalesce(fraction, exact(0), col(c).cast("string"))
