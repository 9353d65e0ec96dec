"""Fits by formula against fits on the same columns, named one by one."""

from __future__ import annotations

import numpy as np
import pytest

from farpoint.functions.expressions import double_array
from farpoint.operators.assign import nearest
from farpoint.operators.kmeans import fit_kmeans, prepare_vectors
from farpoint.plans import formulas
from farpoint.sources.tables import read_table


def test_terms_follow_the_formula(spark):
    rows = spark.createDataFrame([("a", 1.0, 2), ("a", 2.0, 3), ("b", 3.0, 4), ("c", 4.0, 5), ("c", 5.0, 5), ("b", None, 1),
                                  ("b", float("nan"), 1), (None, 1.0, 1)], "kind string, x double, y int")
    vectors, names = formulas.formula_vectors(rows, "~ .")
    # Among the kept rows b is the rarest; the rows left out would have made it the most frequent.
    assert names == ["kind_a", "kind_c", "x", "y"]
    assert sorted(r.vec.toArray().tolist() for r in vectors.collect()) == [
        [0, 0, 3, 4], [0, 1, 4, 5], [0, 1, 5, 5], [1, 0, 1, 2], [1, 0, 2, 3]]
    assert formulas.formula_vectors(rows, "~ . - kind")[1] == ["x", "y"]
    vectors, names = formulas.formula_vectors(rows.dropna(), "~ x + x:y")
    assert names[0] == "x" and vectors.first().vec.toArray()[1] == pytest.approx(vectors.first().vec[0] * 2)


def test_a_formula_of_numbers_gives_the_same_model_as_its_columns(spark, tiny):
    rows = read_table(spark, tiny, "txn_lines").dropna()
    by_formula, names = formulas.fit_formula(rows, "~ trans_qty + trans_amt", 5, seed=3)
    named = prepare_vectors(rows.select(double_array(["trans_qty", "trans_amt"]).alias("features")), "features")
    by_name = fit_kmeans(named, 5, max_iter=40, tol=1e-4, seed=3, features_col="vec")
    assert names == ["trans_qty", "trans_amt"] and sorted(by_formula.sizes) == sorted(by_name.sizes)
    np.testing.assert_allclose(sorted(by_formula.centroids.tolist()), sorted(by_name.centroids.tolist()), rtol=1e-9)


def test_connection_terms_and_sizes(spark, tiny, scratch):
    out = formulas.kmeans_formula_fit(spark, tiny, k=6, root=scratch).collect()
    clusters = {}
    for r in out:
        clusters.setdefault((r.cluster, r["size"]), {})[r.term] = r.value
    vectors, names = formulas.formula_vectors(read_table(spark, tiny, "conn_records"), formulas.CONNECTION_FORMULA)
    x = np.array([r.vec.toArray() for r in vectors.collect()])
    centroids = np.array([[terms[n] for n in names] for _, terms in sorted(clusters.items())])
    ids, _ = nearest(x, centroids)
    assert [size for _, size in sorted(clusters)] == np.bincount(ids).tolist()
    assert {"duration", "flag_SF", "protocol_type_tcp"} <= set(names) and "label" not in " ".join(names)
    for terms in clusters.values():
        for text in ("protocol_type_", "service_", "flag_"):
            values = [v for n, v in terms.items() if n.startswith(text)]
            assert min(values) >= 0 and sum(values) <= 1 + 1e-9
