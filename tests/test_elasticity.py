"""Loading the optional elasticity source."""

from __future__ import annotations

import os
import tempfile

import pytest

from shelfwise.sources.ingest import load_elasticity


def _rows(df):
    return {(r["item_id"], r["store_cluster_id"]): r["elasticity_coeff"] for r in df.collect()}


def test_no_path_or_missing_file_is_empty(spark):
    assert load_elasticity(spark, None).count() == 0
    assert load_elasticity(spark, "/nonexistent/elasticity.parquet").count() == 0
    assert load_elasticity(spark, "/nonexistent/elasticity.csv").count() == 0


def test_csv_keeps_leading_zeros_and_last_row_wins(spark):
    d = tempfile.mkdtemp(prefix="elasticity-")
    path = os.path.join(d, "coeffs.csv")
    with open(path, "w") as fh:
        fh.write("tpnd,store_cluster_id,elasticity_coeff\n"
                 "tea,3,-0.9\nsalt,1,-0.2\n0077,4,-2.6\ntea,3,-1.1\nsalt,1,\n")
    got = _rows(load_elasticity(spark, path))
    assert got == {("tea", 3): -1.1, ("salt", 1): None, ("0077", 4): -2.6}


def test_parquet_source_and_nan_as_null(spark):
    d = tempfile.mkdtemp(prefix="elasticity-")
    path = os.path.join(d, "coeffs.parquet")
    spark.createDataFrame([("jam", 5, -1.9), ("oil", 1, float("nan"))],
                          "tpnd string, store_cluster_id bigint, elasticity_coeff double"
                          ).write.parquet(path)
    assert _rows(load_elasticity(spark, path)) == {("jam", 5): -1.9, ("oil", 1): None}


def test_missing_column_is_named(spark):
    d = tempfile.mkdtemp(prefix="elasticity-")
    path = os.path.join(d, "coeffs.parquet")
    spark.createDataFrame([("jam", 5)], "tpnd string, store_cluster_id bigint").write.parquet(path)
    with pytest.raises(ValueError, match="elasticity_coeff"):
        load_elasticity(spark, path)


def test_null_cluster_is_an_error(spark):
    d = tempfile.mkdtemp(prefix="elasticity-")
    path = os.path.join(d, "coeffs.parquet")
    spark.createDataFrame([("jam", None, -1.9)],
                          "tpnd string, store_cluster_id bigint, elasticity_coeff double"
                          ).write.parquet(path)
    with pytest.raises(ValueError, match="store_cluster_id"):
        load_elasticity(spark, path)
