"""Clustering on the columns that a formula names."""

from __future__ import annotations

from pyspark.ml.feature import RFormula
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.operators.kmeans import DEFAULT, TUNED, KMeansFit, fit_kmeans, prepare
from farpoint.plans.common import DEFAULT_SEED
from farpoint.sources.tables import read_table
from farpoint.workspace import ArtifactStore

#: All columns of a connection record but its id, its time and its label.
CONNECTION_FORMULA = "~ . - conn_id - start_ts - label"

TERMS_SCHEMA = "cluster int, size long, term string, value double"


def formula_vectors(df: DataFrame, formula: str) -> tuple[DataFrame, list[str]]:
    """The feature vectors ``vec`` that ``formula`` makes of ``df``, and the names of their terms.

    The formula knows ``.``, ``+``, ``-`` and ``:``. A number is one term. A
    text column has one for each value but its rarest. Rows with a null or NaN
    in one of the named columns are left out before the values are counted.
    """
    def fitted(rows: DataFrame):
        return RFormula(formula=formula, featuresCol="vec", labelCol="_response", handleInvalid="skip").fit(rows)

    usable = fitted(df).transform(df).select(df.columns)
    vectors = fitted(usable).transform(usable).select("vec")
    # Terms are listed by kind; each has its place in the vector.
    terms = [t for kind in vectors.schema["vec"].metadata["ml_attr"]["attrs"].values() for t in kind]
    names = [t["name"] for t in sorted(terms, key=lambda t: t["idx"])]
    return vectors.select(F.col("vec").alias("vec", metadata={})), names


def fit_formula(df: DataFrame, formula: str, k: int, max_iter: int = TUNED["max_iter"], tol: float = DEFAULT["tol"],
                seed: int = DEFAULT_SEED) -> tuple[KMeansFit, list[str]]:
    """K-means on the terms of ``formula``, and their names in the order of a centroid's values."""
    vectors, names = formula_vectors(df, formula)
    prepared = prepare(vectors)
    fit = fit_kmeans(prepared, k, max_iter=max_iter, tol=tol, seed=seed, features_col="vec")
    prepared.unpersist()
    return fit, names


def kmeans_formula_fit(spark: SparkSession, data_dir: str, formula: str = CONNECTION_FORMULA, k: int = 100,
                       seed: int = DEFAULT_SEED, root: str | None = None) -> DataFrame:
    """Cluster connection records by formula; one row per cluster and term with the centroid's value."""
    store = ArtifactStore(spark, "kmeans_formula_fit", root)
    fit, names = fit_formula(read_table(spark, data_dir, "conn_records"), formula, k, seed=seed)
    rows = [(cluster, size, name, value) for cluster, (size, centroid) in enumerate(zip(fit.sizes, fit.centroids.tolist()))
            for name, value in zip(names, centroid)]
    return store.write(spark.createDataFrame(rows, TERMS_SCHEMA), "centroid_terms")
