"""Stages that later ones read are stored compactly."""

from __future__ import annotations

import pyarrow.parquet as pq

from speakline.session import local_path, write_bucketed, write_table


def test_stored_stages_are_compressed_well(spark):
    rows = spark.range(100)
    for stored in (write_table(rows, "plain"), write_bucketed(rows, "buckets", ["id"])):
        footers = [pq.ParquetFile(local_path(file)).metadata for file in stored.inputFiles()]
        used = {f.row_group(i).column(0).compression for f in footers for i in range(f.num_row_groups)}
        assert used == {"ZSTD"} and stored.count() == 100
