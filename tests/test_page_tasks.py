"""How page bodies are dealt over tasks, parsed and put away."""

import gc

from vitrine.operators import htmltree
from vitrine.plans import history
from vitrine.plans.crawl import Crawl
from vitrine.session import PAGES_PER_TASK, spread


def test_no_task_parses_many_more_pages_than_others(spark):
    pages = spark.range(20 * PAGES_PER_TASK, numPartitions=4).withColumnRenamed("id", "page_id")
    sizes = spread(pages, "page_id").groupBy().count().first()[0], spread(pages, "page_id").rdd.mapPartitions(
        lambda rows: [sum(1 for _ in rows)]).collect()
    assert sizes[0] == sum(sizes[1]) == 20 * PAGES_PER_TASK
    assert max(sizes[1]) < 1.2 * PAGES_PER_TASK


def test_a_read_page_leaves_nothing_to_the_garbage_collector():
    gc.collect()
    gc.disable()
    try:
        doc = htmltree.parse_html("<div><p>a<b>b</b></p><ul><li>c</ul></div>" * 20)
        assert htmltree.evaluate(doc, doc.root, htmltree.text(htmltree.d("b"))) == ["b"] * 20
        doc.release()
        del doc
        assert gc.collect() == 0
    finally:
        gc.enable()


def test_crawl_stages_read_only_the_columns_they_use(spark, sf001):
    crawl = Crawl.of(spark, sf001)
    for stage in (crawl.pages, crawl.edges, crawl.nodes, crawl.visited):
        assert "ReadSchema: struct<profile:string>" in stage.select("profile")._jdf.queryExecution().toString()


def test_bodies_of_captured_products_move_once_and_unsorted(spark, sf001):
    pages = history.captured_pages(spark, sf001)
    plan = pages._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(page_id") == 2 and "Sort" not in plan
    assert pages.count() == pages.select("page_id").distinct().count() > 0
