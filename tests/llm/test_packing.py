"""Buckets of row ids in Spark and in tasks."""

import numpy as np

from atlasflow.llm.packing import NO_ID, id_bucket, id_bucket_column


def test_both_sides_agree_and_regular_ids_spread(spark):
    ids = [*range(0, 64000, 64), -1, -(1 << 40), (1 << 62) + 5, (1 << 63) - 1, NO_ID]
    table = spark.createDataFrame([(i,) for i in ids] + [(None,)], "id long")
    got = [r[0] for r in table.select(id_bucket_column("id", 64)).collect()]
    assert got == id_bucket(np.array([*ids, NO_ID]), 64).tolist()
    assert np.bincount(got, minlength=64).min() > 0 and np.bincount(got).max() < 40
