"""The number of partitions follows the size of the input."""

from __future__ import annotations

import os
import uuid

from speakline.session import PARTITION_BYTES, shuffle_partitions, size_partitions, write_bucketed


def test_partitions_grow_with_the_input(spark):
    size_partitions(spark, 20 * PARTITION_BYTES)
    assert shuffle_partitions(spark) == 20
    stored = write_bucketed(spark.range(2_000), "numbers", ["id"])
    assert len(stored.inputFiles()) == 20 and stored.count() == 2_000
    size_partitions(spark, 1)
    assert shuffle_partitions(spark) == int(spark.conf.get("spark.sql.shuffle.partitions"))
