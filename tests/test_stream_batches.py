"""How streams take up tables of many files."""

import os

import pytest

from vitrine.streaming import jobs

STREAMS = {
    "catalog": (jobs.parsed_all_stages, "append"),
    "hourly arrivals": (jobs.hourly_arrival_stream, "update"),
    "product visits": (jobs.product_visit_stream, "append"),
    "rejects": (jobs.reject_stream, "append"),
    "latest prices": (jobs.latest_price_stream, "update"),
    "product feed": (jobs.product_feed_stream, "append"),
}


@pytest.mark.parametrize("name", STREAMS)
def test_small_files_share_a_batch(spark, data_root, tmp_path, name):
    build, mode = STREAMS[name]
    pages = spark.read.parquet(os.path.join(data_root, "sf0.001", "page_stream.parquet"))
    pages.repartition(4).write.parquet(str(tmp_path / "page_stream.parquet"))
    query = build(jobs.staged_stream(spark, str(tmp_path))).writeStream.format("noop").outputMode(mode).option(
        "checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start()
    query.awaitTermination()
    assert len(list((tmp_path / "state" / "commits").glob("[0-9]*"))) == 1
