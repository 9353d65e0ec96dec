"""Raw connection lines: typed records, parsed vectors and a quarantine.

A line holds the 42 comma-separated fields of a connection record, with no
header. Two validity rules serve different consumers:

* **typed** (loading into the 42 named columns): exactly 42 fields; the
  three categoricals and the label non-empty; the count fields whole numbers
  fitting 64 bits; the rate fields finite decimal numbers.
* **numeric** (building vectors straight from the text): exactly 42 fields
  and fields 0 and 4 to 40 finite numbers; categorical text is taken as
  written.

Both are plain column expressions over the split line, so parsing is a
single projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.functions.expressions import is_blank, parse_double, parse_int, strip_trailing_cr
from farpoint.sources.tables import (
    CONNECTION_FIELDS,
    DOUBLE_POSITIONS,
    INTEGER_POSITIONS,
    NUMERIC_POSITIONS,
)

N_FIELDS = len(CONNECTION_FIELDS)
LABEL_POS = N_FIELDS - 1
CATEGORY_POSITIONS = [1, 2, 3]


def split_lines(lines: DataFrame) -> DataFrame:
    """Add ``_parts`` (the split fields), ``field_count`` and ``_blank``."""
    text = strip_trailing_cr("line")
    df = lines.withColumn("_text", text).withColumn("_parts", F.split(F.col("_text"), ",", -1))
    df = df.withColumn("_blank", is_blank("_text"))
    return df.withColumn(
        "field_count",
        F.when(F.col("_blank"), F.lit(0)).otherwise(F.size("_parts")).cast("int"),
    )


def _field(i: int):
    return F.try_element_at(F.col("_parts"), F.lit(i + 1))


def _typed_values() -> dict[int, object]:
    values = {}
    for i, (_, kind) in enumerate(CONNECTION_FIELDS):
        if kind == "long":
            values[i] = parse_int(_field(i), "bigint")
        elif kind == "double":
            values[i] = parse_double(_field(i))
        else:
            values[i] = _field(i)
    return values


def _position_set(positions) -> object:
    return F.array(*[F.lit(p) for p in positions])


def _all_fields_ok(rule) -> object:
    """True when no field of ``_parts`` breaks ``rule(text, position)``.

    The check is one higher-order expression over the split line, so a
    filter on it refers to the split once however many fields it tests;
    per-field column expressions would each repeat the split when Spark
    pushes the filter down.
    """
    return F.size(F.filter(F.col("_parts"), lambda x, i: ~rule(x, i))) == F.lit(0)


def _typed_rule(x, i):
    ints, doubles = _position_set(INTEGER_POSITIONS), _position_set(DOUBLE_POSITIONS)
    texts = _position_set(CATEGORY_POSITIONS + [LABEL_POS])
    return (
        F.when(F.array_contains(ints, i), F.coalesce(parse_int(x, "bigint").isNotNull(), F.lit(False)))
        .when(F.array_contains(doubles, i), F.coalesce(parse_double(x).isNotNull(), F.lit(False)))
        .when(F.array_contains(texts, i), F.length(x) > 0)
        .otherwise(F.lit(True))
    )


def _numeric_rule(x, i):
    nums = _position_set(NUMERIC_POSITIONS)
    return F.when(F.array_contains(nums, i),
                  F.coalesce(parse_double(x).isNotNull(), F.lit(False))).otherwise(F.lit(True))


def typed_status(df: DataFrame) -> DataFrame:
    """Classify split lines under the typed rule: valid or a reason."""
    status = (
        F.when(F.col("_blank"), F.lit("blank"))
        .when(F.col("field_count") != F.lit(N_FIELDS), F.lit("field_count"))
        .when(~_all_fields_ok(_typed_rule), F.lit("not_numeric"))
        .otherwise(F.lit("valid"))
    )
    return df.withColumn("status", status)


def numeric_valid(df: DataFrame):
    """The numeric rule as a boolean column over split lines."""
    return (~F.col("_blank")) & (F.col("field_count") == F.lit(N_FIELDS)) & _all_fields_ok(_numeric_rule)


def typed_connections(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid lines as line_id, any ``keep`` columns, and the 42 typed columns."""
    df = typed_status(split_lines(lines)).where(F.col("status") == "valid")
    values = _typed_values()
    return df.select("line_id", *keep,
                     *[values[i].alias(name) for i, (name, _) in enumerate(CONNECTION_FIELDS)])


def connection_outcomes(lines: DataFrame) -> DataFrame:
    """Every line once, with its field count and status; the 42 typed columns are null unless it is valid."""
    df, valid = typed_status(split_lines(lines)), F.col("status") == "valid"
    values = _typed_values()
    return df.select("line_id", "src_file", *(F.when(valid, values[i]).alias(name)
                                              for i, (name, _) in enumerate(CONNECTION_FIELDS)), "field_count", "status")


def quarantined_connections(lines: DataFrame) -> DataFrame:
    """Invalid lines with their field count and reason (typed rule)."""
    df = typed_status(split_lines(lines)).where(F.col("status") != "valid")
    return df.select("line_id", "src_file", "field_count", F.col("status").alias("reason"))


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Valid lines (numeric rule) with their parts, numerics and label.

    Columns: line_id, line, numerics (array<double> of fields 0 and 4..40),
    cat_1, cat_2, cat_3 (fields 1..3 as written), label (field 41 as written).
    """
    df = split_lines(lines)
    df = df.where(numeric_valid(df))
    numeric = _position_set(NUMERIC_POSITIONS)
    numerics = F.filter(F.transform("_parts", lambda x: parse_double(x)),
                        lambda x, i: F.array_contains(numeric, i))
    return df.select(
        "line_id",
        "line",
        numerics.alias("numerics"),
        *[_field(i).alias(f"cat_{i}") for i in CATEGORY_POSITIONS],
        _field(LABEL_POS).alias("label"),
    )
