"""Jobs that work straight from raw connection lines (``conn_lines``).

These jobs never build typed records. A line is usable when it has 42
fields whose numeric positions (0 and 4 to 40) hold finite numbers; the
categorical fields are taken as written. The raw-line detector z-scores
field 0, full one-hot indicators of fields 1 to 3 (values numbered in
ascending byte order) and fields 4 to 40, fits k=150, and reports the lines
strictly beyond the 100th largest Euclidean distance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farpoint.functions.expressions import plain_decimal, strip_trailing_cr
from farpoint.operators import outliers
from farpoint.operators.encoding import CategoryEncoder, value_dictionary
from farpoint.operators.kmeans import (
    DEFAULT,
    fit_kmeans,
    model_table,
    prepare,
    prepare_vectors,
)
from farpoint.operators.sampling import bernoulli_sample
from farpoint.operators.scaling import ZScoreScaler
from farpoint.plans.common import (
    DEFAULT_SEED,
    SWEEP_DISTANCE_SCHEMA,
    SWEEP_ENTROPY_SCHEMA,
    k_range,
    persist,
    sweep,
)
from farpoint.sources.connection_text import parsed_lines, typed_connections
from farpoint.sources.tables import CONNECTION_FIELDS, NUMERIC_POSITIONS, read_table
from farpoint.workspace import ArtifactStore

# Names of the three categorical fields, by their position in a line.
CATEGORY_FIELDS = {1: "protocol_type", 2: "service", 3: "flag"}
LINE_NUMERIC_NAMES = [CONNECTION_FIELDS[i][0] for i in NUMERIC_POSITIONS]
# 'tight' convergence of the raw-line fits: MLlib's 20 iterations, tol 1e-6.
TIGHT = {"max_iter": 20, "tol": 1e-6}


def line_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable lines with numerics, the three categoricals by name, and label."""
    df = parsed_lines(read_table(spark, data_dir, "conn_lines", spread=True))
    return df.select("line_id", "line", "numerics", "label",
                     *[F.col(f"cat_{i}").alias(name) for i, name in CATEGORY_FIELDS.items()])


def raw_line_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per last comma-separated field, over every line of the feed."""
    df = read_table(spark, data_dir, "conn_lines")
    key = F.substring_index(strip_trailing_cr("line"), ",", -1)
    return df.groupBy(key.alias("label")).agg(F.count(F.lit(1)).alias("count"))


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(field, value, idx): categorical values numbered in ascending byte order."""
    names = list(CATEGORY_FIELDS.values())
    return value_dictionary(line_rows(spark, data_dir), names).select(
        F.col("column").alias("field"), "value", "idx")


def connection_line_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and the 38 numeric fields of each line valid under the typed rule."""
    typed = typed_connections(read_table(spark, data_dir, "conn_lines", spread=True))
    return typed.select(
        "line_id",
        "label",
        F.array(*[F.col(CONNECTION_FIELDS[i][0]).cast("double") for i in NUMERIC_POSITIONS])
        .alias("features"),
    )


def line_encoder(rows: DataFrame) -> CategoryEncoder:
    return CategoryEncoder.fit_values(rows, list(CATEGORY_FIELDS.values()), drop_last=False)


def one_hot_lines(rows: DataFrame, enc: CategoryEncoder) -> tuple[DataFrame, list[str]]:
    """Add ``features``: field 0, full indicators of fields 1-3, fields 4-40."""
    x = F.col("numerics")
    fields = list(CATEGORY_FIELDS.values())
    names = [LINE_NUMERIC_NAMES[0], *(n for c in fields for n in enc.names(c)), *LINE_NUMERIC_NAMES[1:]]
    return rows.withColumn("features", F.concat(
        F.slice(x, 1, 1), *map(enc.vector, fields), F.slice(x, 2, len(NUMERIC_POSITIONS) - 1))), names


def line_one_hot_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """line_id, label and the one-hot spliced feature vector of each usable line."""
    rows = line_rows(spark, data_dir)
    feats, _ = one_hot_lines(rows, line_encoder(rows))
    return feats.select("line_id", "label", "features")


def zscored_lines(spark: SparkSession, data_dir: str, store: ArtifactStore, one_hot: bool = True):
    """Usable lines with ``scaled`` z-scores; writes dictionaries and statistics.

    Returns (scaled lines, cached parsed lines); release the second when done.
    """
    rows = prepare(line_rows(spark, data_dir))
    if one_hot:
        enc = line_encoder(rows)
        store.write(enc.to_df(spark), "dictionaries")
        feats, names = one_hot_lines(rows, enc)
    else:
        feats, names = rows.withColumn("features", F.col("numerics")), LINE_NUMERIC_NAMES
    scaler = ZScoreScaler.fit(feats, names)
    store.write(scaler.to_df(spark), "means_and_deviations")
    return scaler.transform(feats), rows


def kmeans_zscore_fit(spark: SparkSession, data_dir: str, k: int = 150, seed: int = DEFAULT_SEED,
                      root: str | None = None) -> DataFrame:
    """k=150 on z-scored one-hot line vectors, tolerance 1e-6."""
    store = ArtifactStore(spark, "kmeans_zscore_fit", root)
    scaled, rows = zscored_lines(spark, data_dir, store)
    prepared = scaled.select("scaled")
    fit = fit_kmeans(prepared, k, max_iter=TIGHT["max_iter"], tol=TIGHT["tol"], seed=seed,
                     features_col="scaled")
    out = store.write(model_table(spark, fit), "model")
    rows.unpersist()
    return out


def raw_line_outlier_detection(spark: SparkSession, data_dir: str, k: int = 150,
                               seed: int = DEFAULT_SEED, top_n: int = 100,
                               root: str | None = None) -> DataFrame:
    """Lines strictly beyond the 100th largest Euclidean distance from their centroid."""
    store = ArtifactStore(spark, "raw_line_outlier_detection", root)
    scaled, rows = zscored_lines(spark, data_dir, store)
    prepared = scaled.select("line_id", "line", "scaled")
    fit = fit_kmeans(prepared, k, max_iter=TIGHT["max_iter"], tol=TIGHT["tol"], seed=seed,
                     features_col="scaled")
    scored = persist(fit.assign(prepared, "scaled", squared=False).drop("scaled"))
    threshold = outliers.distance_threshold(scored, top_n)
    store.write(model_table(spark, fit), "centroids")
    flagged = store.write(outliers.flag(scored, threshold, inclusive=False), "flagged")
    store.write_text(flagged.select("line"), "flagged_lines")
    count = flagged.count()
    store.write_rows([{"rows": scored.count(), "flagged": count, "threshold": threshold,
                       "inclusive": False, "top_n": top_n}], "summary", outliers.SUMMARY_SCHEMA)
    store.write_json({"k": k, "clusters": int(fit.centroids.shape[0]), "iterations": fit.iterations,
                      "converged": fit.converged,
                      "seed": seed, "top_n": top_n,
                      "threshold": threshold, "flagged": count}, "run")
    rows.unpersist()
    scored.unpersist()
    return flagged.select("line_id", "line", "cluster", "distance")


def cluster_sample_export(spark: SparkSession, data_dir: str, k: int = 100, fraction: float = 0.05,
                          seed: int = DEFAULT_SEED, root: str | None = None) -> DataFrame:
    """Cluster raw numerics (k=100) and export a 5% sample as 'cluster,f1,...,fn'."""
    store = ArtifactStore(spark, "cluster_sample_export", root)
    prepared = prepare(line_rows(spark, data_dir).select("line_id", "numerics"))
    fit = fit_kmeans(prepared, k, max_iter=TIGHT["max_iter"], tol=TIGHT["tol"], seed=seed,
                     features_col="numerics")
    store.write(fit.centroid_df(spark), "centroids")
    sample = fit.assign(bernoulli_sample(prepared, fraction, seed, ["line_id"]), "numerics")
    x = F.col("numerics")
    text = F.concat_ws(",", F.col("cluster").cast("string"),
                       *[plain_decimal(x[i]) for i in range(len(NUMERIC_POSITIONS))])
    out = store.write_text(sample.select(text.alias("value")), "sample")
    prepared.unpersist()
    return out


def _line_sweep(spark, data_dir, job, plan_ks, scaling, seed, root, kind):
    store = ArtifactStore(spark, job, root)
    rows = None
    if scaling == "raw":
        data, col = line_rows(spark, data_dir).withColumn("features", F.col("numerics")), "features"
    else:
        data, rows = zscored_lines(spark, data_dir, store, one_hot=(scaling == "onehot"))
        col = "scaled"
    prepared = prepare_vectors(data, col, ("label",))
    if rows is not None:
        prepared.count()
        rows.unpersist()
    results = sweep(spark, prepared, plan_ks, kind, store, seed=seed, features_col="vec", label_col="label")
    prepared.unpersist()
    if kind == "distance":
        rows = [{"k": r["k"], "setting": r["setting"], "distance": r["score"]} for r in results]
        return store.write_rows(rows, "distances", SWEEP_DISTANCE_SCHEMA)
    rows = [{"k": r["k"], "entropy": r["score"]} for r in results]
    return store.write_rows(rows, "entropies", SWEEP_ENTROPY_SCHEMA)


def line_raw_distance_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                            root: str | None = None, ks: list[int] | None = None) -> DataFrame:
    """Mean Euclidean distance on raw numerics: k 5..30 'default', 30..100 'tight'."""
    plan = ([(k, "default", DEFAULT["max_iter"], DEFAULT["tol"]) for k in ks or k_range(5, 30, 5)]
            + [(k, "tight", TIGHT["max_iter"], TIGHT["tol"]) for k in ks or k_range(30, 100, 10)])
    return _line_sweep(spark, data_dir, "line_raw_distance_sweep", plan, "raw", seed, root, "distance")


def line_zscore_distance_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                               root: str | None = None, ks: list[int] | None = None) -> DataFrame:
    """Mean Euclidean distance on z-scored numerics, k 60..120 step 10."""
    plan = [(k, "tight", TIGHT["max_iter"], TIGHT["tol"]) for k in ks or k_range(60, 120, 10)]
    return _line_sweep(spark, data_dir, "line_zscore_distance_sweep", plan, "zscore", seed, root,
                       "distance")


def line_onehot_distance_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                               root: str | None = None, ks: list[int] | None = None) -> DataFrame:
    """Mean Euclidean distance on z-scored one-hot vectors, k 80..160 step 10."""
    plan = [(k, "tight", TIGHT["max_iter"], TIGHT["tol"]) for k in ks or k_range(80, 160, 10)]
    return _line_sweep(spark, data_dir, "line_onehot_distance_sweep", plan, "onehot", seed, root,
                       "distance")


def line_onehot_entropy_sweep(spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED,
                              root: str | None = None, ks: list[int] | None = None) -> DataFrame:
    """Weighted label entropy on z-scored one-hot vectors, k 80..160 step 10."""
    plan = [(k, "tight", TIGHT["max_iter"], TIGHT["tol"]) for k in ks or k_range(80, 160, 10)]
    return _line_sweep(spark, data_dir, "line_onehot_entropy_sweep", plan, "onehot", seed, root,
                       "entropy")


# Expected-result SQL (DuckDB dialect) for the raw-line jobs whose result plain SQL
# can state; tests compare the jobs with it over a view named conn_lines.
_NUMBER_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_USABLE_LINES_SQL = f"""
SELECT *, string_split(regexp_replace(line, '\\r$', ''), ',') AS f FROM conn_lines
"""
_USABLE_FILTER_SQL = "len(f) = 42 AND trim(regexp_replace(line, '\\r$', '')) <> '' AND " + " AND ".join(
    f"regexp_full_match(trim(f[{i + 1}]), '{_NUMBER_RE}') AND isfinite(TRY_CAST(trim(f[{i + 1}]) AS DOUBLE))"
    for i in NUMERIC_POSITIONS)

RAW_LINE_LABEL_COUNTS_SQL = r"""
SELECT string_split(regexp_replace(line, '\r$', ''), ',')[-1] AS label, count(*) AS count
FROM conn_lines GROUP BY 1
"""

CATEGORY_DICTIONARY_SQL = f"""
WITH usable AS (SELECT * FROM ({_USABLE_LINES_SQL}) WHERE {_USABLE_FILTER_SQL}),
long AS (
  SELECT DISTINCT 'protocol_type' AS field, f[2] AS value FROM usable
  UNION SELECT DISTINCT 'service', f[3] FROM usable
  UNION SELECT DISTINCT 'flag', f[4] FROM usable
)
SELECT field, value,
       CAST(row_number() OVER (PARTITION BY field ORDER BY value) - 1 AS INTEGER) AS idx
FROM long WHERE value IS NOT NULL
"""

LINE_ONE_HOT_FULL_SQL = f"""
WITH usable AS (SELECT * FROM ({_USABLE_LINES_SQL}) WHERE {_USABLE_FILTER_SQL}),
dicts AS (
  SELECT list_sort(list_distinct(list(f[2]))) AS v1, list_sort(list_distinct(list(f[3]))) AS v2,
         list_sort(list_distinct(list(f[4]))) AS v3
  FROM usable
)
SELECT line_id, f[42] AS label,
       list_concat([CAST(trim(f[1]) AS DOUBLE)],
                   list_transform(v1, lambda v: CASE WHEN v = f[2] THEN 1.0 ELSE 0.0 END),
                   list_transform(v2, lambda v: CASE WHEN v = f[3] THEN 1.0 ELSE 0.0 END),
                   list_transform(v3, lambda v: CASE WHEN v = f[4] THEN 1.0 ELSE 0.0 END),
                   [{", ".join(f"CAST(trim(f[{i + 1}]) AS DOUBLE)" for i in NUMERIC_POSITIONS[1:])}]
       ) AS features
FROM usable, dicts
"""
