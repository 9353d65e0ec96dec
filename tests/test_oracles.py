"""Queries whose result plain SQL can state, compared with DuckDB."""

from __future__ import annotations

import os

import pytest

from farpoint.plans import connections, feeds, lines, sales
from helpers import assert_same_rows, duck

CASES = [
    (sales.sales_label_counts, sales.SALES_LABEL_COUNTS_SQL, True),
    (sales.sales_feature_moments, sales.SALES_FEATURE_MOMENTS_SQL, False),
    (sales.sales_feature_vectors, sales.SALES_FEATURE_VECTORS_SQL, False),
    (sales.sales_unit_std_scaling, sales.SALES_UNIT_STD_SCALING_SQL, False),
    (connections.connection_label_counts, connections.CONNECTION_LABEL_COUNTS_SQL, True),
    (connections.label_family_rollup, connections.LABEL_FAMILY_ROLLUP_SQL, True),
    (connections.connection_feature_moments, connections.CONNECTION_FEATURE_MOMENTS_SQL, False),
    (connections.connection_feature_vectors, connections.CONNECTION_FEATURE_VECTORS_SQL, False),
    (connections.connection_zscore, connections.CONNECTION_ZSCORE_SQL, False),
    (connections.category_frequency_index, connections.CATEGORY_FREQUENCY_INDEX_SQL, False),
    (connections.nearest_centroid_assignment, connections.NEAREST_CENTROID_ASSIGNMENT_SQL, False),
    (connections.centroid_squared_distance, connections.CENTROID_SQUARED_DISTANCE_SQL, False),
    (connections.centroid_euclidean_distance, connections.CENTROID_EUCLIDEAN_DISTANCE_SQL, False),
    (connections.mean_squared_cost, connections.MEAN_SQUARED_COST_SQL, False),
    (connections.mean_euclidean_distance, connections.MEAN_EUCLIDEAN_DISTANCE_SQL, False),
    (connections.cluster_label_contingency, connections.CLUSTER_LABEL_CONTINGENCY_SQL, False),
    (connections.cluster_sizes, connections.CLUSTER_SIZES_SQL, False),
    (connections.cluster_label_members, connections.CLUSTER_LABEL_MEMBERS_SQL, False),
    (connections.cluster_label_entropy, connections.CLUSTER_LABEL_ENTROPY_SQL, False),
    (connections.weighted_cluster_entropy, connections.WEIGHTED_CLUSTER_ENTROPY_SQL, False),
    (connections.top_distances, connections.TOP_DISTANCES_SQL, False),
    (connections.distance_threshold_flags, connections.DISTANCE_THRESHOLD_FLAGS_SQL, False),
    (lines.raw_line_label_counts, lines.RAW_LINE_LABEL_COUNTS_SQL, False),
    (lines.category_dictionary, lines.CATEGORY_DICTIONARY_SQL, False),
    (feeds.sales_text_load, feeds.SALES_TEXT_LOAD_SQL, False),
    (feeds.sales_text_quarantine, feeds.SALES_TEXT_QUARANTINE_SQL, False),
    (feeds.connection_text_load, feeds.CONNECTION_TEXT_LOAD_SQL, False),
    (feeds.connection_line_quarantine, feeds.CONNECTION_LINE_QUARANTINE_SQL, False),
    (lines.connection_line_parse, feeds.CONNECTION_LINE_PARSE_SQL, False),
    (lines.line_one_hot_full, lines.LINE_ONE_HOT_FULL_SQL, False),
    (connections.one_hot_drop_last, connections.ONE_HOT_DROP_LAST_SQL, False),
    (connections.mixed_feature_vectors, connections.MIXED_FEATURE_VECTORS_SQL, False),
    (connections.random_projection_3d, connections.RANDOM_PROJECTION_3D_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_sql(spark, data_root, scale, job, sql, ordered):
    data_dir = os.path.join(data_root, scale)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {scale} tables")
    got = [tuple(r) for r in job(spark, data_dir).collect()]
    expected = [tuple(r) for r in duck(data_dir).execute(sql).fetchall()]
    if job is connections.top_distances:
        # Equal distances (two records around their own midpoint) may rank
        # either way in the other engine's rounding; compare the rows.
        got, expected = [r[1:] for r in got], [r[1:] for r in expected]
    assert_same_rows(got, expected, rel=1e-7, abs_=1e-9, ordered=ordered)
