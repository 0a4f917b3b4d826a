"""Edge-case tests for jobs whose results can be expressed in SQL."""

import pyarrow.parquet as pq
import pytest
from tabloom.plans.trips import features as trip_features


def test_scaling_audit_lists_features_for_empty_split(spark, small_dir, tmp_path):
    for name, row_limit in (("trip_train.parquet", None), ("trip_test.parquet", 0)):
        pq.write_table(
            pq.read_table(f"{small_dir}/{name}")[:row_limit], tmp_path / name
        )
    audit = trip_features.trip_scaling_audit(spark, str(tmp_path)).collect()
    test_split_stats = [row[2:] for row in audit if row.split == "test"]
    assert test_split_stats == [(0, None, None)] * (len(audit) // 2)
