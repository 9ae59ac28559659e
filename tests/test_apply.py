"""Writers of table changes: reruns add nothing twice, exports keep their format."""

from __future__ import annotations

import pytest

from croplake.plans import dashboard


def test_map_extent(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    farms = spark.read.parquet(f"{root}/farms.parquet").collect()
    r = dashboard.farm_map_extent(spark, root).first()
    assert (r.farm_count, r.min_lat, r.max_lng) == (len(farms), min(f.lat for f in farms), max(f.lng for f in farms))
    assert tuple(dashboard.farm_map_extent(spark, root, town="nowhere").first()) == (0, *[None] * 6)
