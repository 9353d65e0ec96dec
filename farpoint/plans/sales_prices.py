"""Sales lines priced far from their product's usual price."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators import outliers
from farpoint.operators.numbering import number_rows
from farpoint.plans.common import DEFAULT_SEED
from farpoint.plans.sales import SALES_COLUMNS, detect_scaled, kept_sales
from farpoint.sources.tables import read_table
from farpoint.workspace import ArtifactStore


def with_unit_price(lines: DataFrame) -> DataFrame:
    """Lines of a known product with a positive, finite price per unit, as ``unit_price``.

    Returns, whose amount and quantity are both negative, have one too.
    """
    price = F.try_divide(F.col("trans_amt"), F.col("trans_qty").cast("double"))
    return lines.withColumn("unit_price", price).where(
        F.col("fcc_cd").isNotNull() & (F.col("unit_price") > 0) & (F.col("unit_price") < float("inf")))


def usual_prices(priced: DataFrame, store: ArtifactStore) -> DataFrame:
    """(fcc_cd, usual_price): the exact median unit price of each product.

    Prices are ranked over ranges of rows, so the lines of a product that
    sells most of all are spread over many tasks. The transaction id orders
    equal prices and lets a range end between them.
    """
    ranked = number_rows(priced.select("fcc_cd", "unit_price", "txn_id"), ["unit_price", "txn_id"], store, "prices",
                         within=("fcc_cd",))
    middle = F.col("place").isin(F.expr("(total - 1) div 2"), F.expr("total div 2"))
    return ranked.where(middle).groupBy("fcc_cd").agg(F.avg("unit_price").alias("usual_price"))


def product_price_outliers(spark: SparkSession, data_dir: str, k: int = 240, seed: int = DEFAULT_SEED,
                           top_n: int = 100, root: str | None = None) -> DataFrame:
    """The lines whose unit price differs most from the product's median, by ratio.

    ``detector_flagged`` says whether the clustering detector finds the line
    as well; it measures amounts and quantities over all products, so it
    overlooks a cheap product sold at ten times its price. Exact repeats of
    a line count once.
    """
    store = ArtifactStore(spark, "product_price_outliers", root)
    lines = store.write(read_table(spark, data_dir, "txn_lines").dropDuplicates(), "lines")
    priced = with_unit_price(lines)
    usual = store.write(usual_prices(priced, store), "usual_prices")
    ratio = F.col("unit_price") / F.col("usual_price")
    compared = store.write(priced.join(usual, "fcc_cd").withColumn("deviation", F.greatest(ratio, 1 / ratio)), "compared")
    far = outliers.flag(compared, outliers.distance_threshold(compared, top_n, "deviation"), "deviation")

    result = detect_scaled(spark, kept_sales(lines), store, k=k, seed=seed, top_n=top_n)
    result.scored.unpersist()
    found = result.flagged.select(*(F.col(c).alias(f"_{c}") for c in SALES_COLUMNS))
    same = F.lit(True)
    for c in SALES_COLUMNS:
        same &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return store.write(far.join(found, same, "left").select(
        *SALES_COLUMNS, "unit_price", "usual_price", "deviation", F.col("_txn_id").isNotNull().alias("detector_flagged")),
        "price_outliers")
