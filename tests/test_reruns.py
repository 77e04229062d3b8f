"""Tables stored as folders, reruns into the same place, quiet days and exact values."""

from __future__ import annotations

from sparkfolio.operators.graph import connected_components
from sparkfolio.operators.text import clean_html
from sparkfolio.plans import covid
from sparkfolio.streaming.common import run_to_end, stream_table


def test_stream_reads_a_table_stored_as_part_files(spark, small, tmp_path):
    trades = spark.read.parquet(f"{small}/trades.parquet")
    trades.repartition(3).write.parquet(f"{tmp_path}/trades.parquet")
    query = (stream_table(spark, str(tmp_path), "trades").writeStream.format("parquet").option("path", f"{tmp_path}/out")
             .option("checkpointLocation", f"{tmp_path}/check").trigger(availableNow=True).start())
    run_to_end(query)
    assert spark.read.parquet(f"{tmp_path}/out").count() == trades.count()


def test_staging_rerun_replaces_the_table(spark, small, tmp_path):
    first = covid.vaccination_staging_job(spark, small, output=str(tmp_path / "stage")).count()
    assert covid.vaccination_staging_job(spark, small, output=str(tmp_path / "stage")).count() == first


def test_link_addresses_are_decoded_once(spark):
    text = '<a href="https://x.org/?a=1&amp;copy=2">t</a>'
    assert spark.createDataFrame([(text,)], "t string").select(clean_html("t")).first()[0] == text


def test_a_long_chain_is_one_component(spark):
    order = [0, *range(299, 0, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "src bigint, dst bigint")
    labels = connected_components(spark.range(301).select("id"), edges)
    assert {tuple(r) for r in labels.groupBy("label").count().collect()} == {(0, 300), (300, 1)}
