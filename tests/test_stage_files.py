"""Test the on-disk Parquet format of stages."""

import pyarrow.parquet as pq

from cardsignal.sources.stages import StageStore


def test_stage_uses_zstd_without_dictionary_encoding(spark, tmp_path):
    df = spark.range(0, 1_000, 1, 1).selectExpr("id % 10 / 7D AS mean")
    stage = StageStore(spark, str(tmp_path)).table("means", [], lambda: df)
    (parquet_path,) = tmp_path.rglob("*.parquet")
    column = pq.read_metadata(parquet_path).row_group(0).column(0)
    assert column.compression == "ZSTD" and not column.has_dictionary_page
    assert stage.rows.collect() == df.collect()
