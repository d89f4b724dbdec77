"""Test warehouse table compression and reading files with mixed codecs."""

from dataclasses import replace
from pathlib import Path

from funnelmill.sources.datasets import FUNNEL
from funnelmill.tables import RAW_FUNNEL
from tests.support import assert_same_rows, make_df, lead


def test_warehouse_codec_writes_smaller_files_than_snappy(spark, warehouse):
    df = make_df(
        spark, FUNNEL, [lead(seq, f"id{seq}") for seq in range(5000)]
    ).coalesce(1)
    replace(warehouse, compression="snappy").append(RAW_FUNNEL, df)
    warehouse.append(RAW_FUNNEL, df)
    snappy_size, warehouse_codec_size = (
        file.stat().st_size
        for file in sorted(Path(warehouse.location).rglob("*.parquet"))
    )
    assert warehouse_codec_size < 0.7 * snappy_size
    assert_same_rows(warehouse.read(RAW_FUNNEL).select(df.columns), df.union(df))
