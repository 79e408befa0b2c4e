"""Plan shape: one parse per page, no page bodies in a shuffle, filters at the scan."""

from pyspark.sql import functions as F

from pages import CARD_PRODUCT
from pages import staged as pages_of
from vitrine.operators import products as PR
from vitrine.plans import crawl, staged
from vitrine.streaming import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_staged_fields_parse_once_and_shuffle_no_bodies(spark, sf001):
    df = staged.extract_products(spark, sf001)
    plan = _plan(df)
    assert plan.count("ArrowEvalPython [parse_batch") == 1
    for line in plan.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "html" not in line


def test_filter_on_parsed_fields_does_not_parse_twice(spark, sf001):
    parsed = staged.staged_products(spark, sf001)
    df = parsed.where(PR.title() != "").select("page_id", PR.title().alias("t"))
    assert _plan(df).count("ArrowEvalPython [parse_batch") == 1


def test_rejects_parse_once(spark):
    page = {"url": "https://x.example/p/1.html", "html": CARD_PRODUCT, "profile": "card_store", "stage": "product"}
    assert _plan(jobs.reject_stream(pages_of(spark, [page]))).count("ArrowEvalPython [parse_batch") == 1


def test_scan_prunes_columns_and_pushes_filters(spark, sf001):
    df = staged.late_arrivals(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "html" not in scan.split("ReadSchema")[1]
    products = staged.staged_products(spark, sf001)
    scan = [line for line in _plan(products).splitlines() if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(stage), EqualTo(stage,product)]" in scan


def test_crawl_parses_each_page_once(spark, sf001):
    c = crawl.Crawl(spark, sf001)
    plan = _plan(crawl.parse_pages(c.routed))
    assert plan.count("ArrowEvalPython [parse_batch") == 1


def test_results_do_not_depend_on_partitioning(spark, sf001):
    a = staged.number_media(spark, sf001)
    b = staged.number_media(spark, sf001).repartition(3, "media_url")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    counts = a.groupBy("page_id", "media_type").agg(F.max("media_counts").alias("m"), F.count("*").alias("n"))
    assert counts.where("m != n").count() == 0


def test_replays_removed_after_narrowing(spark, sf001):
    from vitrine.plans import staged as S

    pages = S.staged_pages(spark, sf001).where("stage = 'product'")
    distinct = pages.select("page_id").distinct().count()
    assert pages.count() > distinct  # the staged table holds replays
    for job in (S.product_titles, S.product_prices, S.category_paths):
        df = job(spark, sf001)
        assert df.count() == df.select("page_id").distinct().count()
    assert S.product_titles(spark, sf001).count() == distinct
    media = S.number_media(spark, sf001)
    assert media.count() == media.select("page_id", "media_type", "media_counts").distinct().count()
    plan = _plan(S.product_titles(spark, sf001))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert shuffles and all("description" not in line and "raw" not in line for line in shuffles)


def test_crawl_is_shared_until_an_input_table_changes(spark, data_root, tmp_path):
    import os
    import shutil

    import pyarrow.parquet as pq

    folder = str(tmp_path)
    for name in crawl.INPUTS:
        shutil.copyfile(os.path.join(data_root, "sf0.001", f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    first = crawl.Crawl.of(spark, folder)
    assert crawl.Crawl.of(spark, folder) is first
    reached = first.nodes.count()
    starts = pq.read_table(os.path.join(folder, "crawl_starts.parquet"))
    pq.write_table(starts.slice(0, 1), os.path.join(folder, "crawl_starts.parquet"))
    second = crawl.Crawl.of(spark, folder)
    assert second is not first
    assert 0 < second.nodes.count() < reached
