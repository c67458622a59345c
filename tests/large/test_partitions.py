"""Test that horse history partition sizes stay bounded as the results table grows."""

from __future__ import annotations

import pytest
from furlong.operators.skew import estimate_partition_count


@pytest.mark.parametrize("rows", [10**6, 10**8, 10**10])
def test_partition_count_scales_with_row_count(spark, rows):
    assert rows / estimate_partition_count(spark, rows) <= 500_000
