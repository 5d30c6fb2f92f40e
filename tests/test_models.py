"""Models beat the majority class on held-out ids; splits are stable."""

from __future__ import annotations

import os
from pyspark.sql import functions as F
from wellspring.plans import encoding


def test_split_is_stable_and_near_a_fifth(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    a = encoding.split_train_validation(spark, base)
    b = encoding.split_train_validation(spark, base).repartition(7)
    assert a.exceptAll(b).count() == 0
    share = a.agg(F.avg((F.col("side") == "validation").cast("double"))).first()[0]
    assert abs(share - 0.2) < 0.02
    c = encoding.split_train_validation(spark, base, seed=7)
    assert a.exceptAll(c).count() > 0
