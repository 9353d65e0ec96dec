"""Raw delimited sales feed: typed rows and a quarantine.

Each line of the feed is one record of eight fields: wk_id, trans_dt,
fcc_cd, shop_cd, trans_typ_nbr, trans_qty, trans_amt, label. A file uses
either ';' or ',' throughout, may start with a header, and pads shop codes
with zeros. Classification is one projection over the lines (no shuffle):

* one trailing carriage return is removed;
* the delimiter is ';' when the line contains one, else ',';
* fields are trimmed of spaces;
* a line whose first field is ``wk_id`` (any case) is a header and skipped;
* ``blank``: empty after trimming;
* ``field_count``: not exactly eight fields;
* ``not_numeric``: an integer field that is not a whole number fitting 32
  bits, or an amount that is not a finite decimal number;
* otherwise ``valid``.

Every line gets exactly one status, so valid rows, headers and quarantined
lines together account for the whole feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farpoint.functions.expressions import is_blank, parse_double, parse_int, strip_trailing_cr

SALES_TEXT_FIELDS = [
    "wk_id", "trans_dt", "fcc_cd", "shop_cd", "trans_typ_nbr", "trans_qty", "trans_amt", "label",
]
_INT_FIELDS = [f for f in SALES_TEXT_FIELDS if f != "trans_amt"]

TYPED_COLUMNS = ["line_id", "file_name", "line_no"] + SALES_TEXT_FIELDS
QUARANTINE_COLUMNS = ["line_id", "file_name", "line_no", "line", "reason"]


def line_fields(text: Column) -> Column:
    """The trimmed fields of a line, cut at ``;`` if it has one, else at ``,``."""
    parts = F.when(F.instr(text, ";") > 0, F.split(text, ";", -1)).otherwise(F.split(text, ",", -1))
    return F.transform(parts, lambda p: F.trim(p))


def _field_ok(x, i):
    amount = F.lit(SALES_TEXT_FIELDS.index("trans_amt"))
    return F.coalesce(
        F.when(i == amount, parse_double(x).isNotNull()).otherwise(parse_int(x, "int").isNotNull()),
        F.lit(False),
    )


def classify_sales_lines(lines: DataFrame) -> DataFrame:
    """Add ``status`` and the eight typed fields (null unless valid).

    Validity is one higher-order check over the split fields, so filters on
    the status refer to the split line once.
    """
    text = strip_trailing_cr("line")
    df = lines.withColumn("_fields", line_fields(text)).withColumn("_blank", is_blank(text))
    f = F.col("_fields")
    all_ok = F.size(F.filter(f, lambda x, i: ~_field_ok(x, i))) == F.lit(0)
    header = F.lower(F.try_element_at(f, F.lit(1))) == F.lit("wk_id")
    status = (
        F.when(header, F.lit("header"))
        .when(F.col("_blank"), F.lit("blank"))
        .when(F.size(f) != F.lit(len(SALES_TEXT_FIELDS)), F.lit("field_count"))
        .when(~all_ok, F.lit("not_numeric"))
        .otherwise(F.lit("valid"))
    )
    df = df.withColumn("status", status)
    valid = F.col("status") == F.lit("valid")
    for i, name in enumerate(SALES_TEXT_FIELDS):
        raw = F.try_element_at(f, F.lit(i + 1))
        value = parse_double(raw) if name == "trans_amt" else parse_int(raw, "int")
        df = df.withColumn(name, F.when(valid, value))
    return df.drop("_fields", "_blank")


def sales_outcomes(classified: DataFrame) -> DataFrame:
    """Every line once, with its status: typed fields if valid, else the line itself.

    Written parted by status, this is the typed table and the quarantine in one pass.
    """
    keys = [c for c in TYPED_COLUMNS if c in classified.columns]
    return classified.select(*keys, F.when(F.col("status") != "valid", F.col("line")).alias("line"), "status")


def typed_sales(classified: DataFrame) -> DataFrame:
    """Valid lines as typed sales rows, keeping line identity."""
    return classified.where(F.col("status") == "valid").select(*TYPED_COLUMNS)


def quarantined_sales(classified: DataFrame) -> DataFrame:
    """Lines that are neither valid nor a header, with the reason."""
    bad = classified.where(~F.col("status").isin("valid", "header"))
    return bad.select("line_id", "file_name", "line_no", "line", F.col("status").alias("reason"))
