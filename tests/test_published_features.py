"""Tests for published report tables."""

import numpy as np
import pandas as pd
import pytest
from orderlens.plans import outliers
from tests.support import assert_same_rows


def test_published_outlier_report_is_rounded_to_two_decimals(spark, tiny_dir, tmp_path):
    report = outliers.outlier_report(spark, tiny_dir, str(tmp_path)).toPandas()
    assert_same_rows(
        pd.read_parquet(tmp_path / "outlier_report").to_numpy(),
        report.round(2).to_numpy(),
    )
