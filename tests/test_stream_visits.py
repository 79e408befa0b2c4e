"""Links followed on the stream, against the same pairing in plain Python."""

from pyspark.sql import functions as F

from vitrine.plans import staged
from vitrine.streaming import jobs as streaming


def plain_visits(spark, folder):
    """Every product link of the staged listings with every staged page of its URL."""
    links = staged.links_of_listings(staged.staged_listings(spark, folder)).where("kind = 'product'").collect()
    own = {r.page_id: r.trail for r in staged.breadcrumb_trails(spark, folder).collect()}
    products = {}
    for r in staged.staged_pages(spark, folder).where("stage = 'product'").select("page_id", "url").distinct().collect():
        products.setdefault(r.url.split("#")[0], []).append(r.page_id)
    rows = []
    for link in links:
        for page in products.get(link.dst_url, []):
            trail = link.trail or own[page]
            rows.append((link.page_id, link.pos, page, link.dst_url, trail, trail[-1] if trail else ""))
    return sorted(rows)


def test_products_and_listings_pair_in_any_order(spark, sf001, tmp_path):
    pages, table, out = staged.staged_pages(spark, sf001), tmp_path / "page_stream.parquet", tmp_path / "out"

    def arrive(part):
        pages.where(F.pmod(F.hash("page_id"), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(str(table))

    # The last third arrives after a restart.
    for parts in ([2, 0], [1]):
        for part in parts:
            arrive(part)
        query = streaming.product_visit_stream(streaming.staged_stream(spark, str(tmp_path))).writeStream.format("parquet").option(
            "checkpointLocation", str(tmp_path / "checkpoint")).option("path", str(out)).trigger(availableNow=True).start()
        query.awaitTermination()
    expected = plain_visits(spark, sf001)
    assert sorted(map(tuple, spark.read.parquet(str(out)).collect())) == expected and len(expected) > 50
