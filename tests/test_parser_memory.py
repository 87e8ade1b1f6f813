"""Tests that a parsing task's memory usage stays bounded as it processes pages. All pages are synthetic."""

import gc
import sys

import pyarrow as pa

from carsift.functions import markup
from carsift.functions.markup import ElementFinder, Selector
from carsift.operators.extraction import find_elements

WILDCARD_SELECTOR = Selector("*", after="*")


def varied_page(number):
    """Build a page with a unique tag sequence derived from the bits of ``number``."""
    tags = ("ib"[number >> bit & 1] for bit in range(30))
    return "".join(f"<p><u>label</u><{tag}>value</{tag}></p>" for tag in tags)


def count_allocated_blocks():
    gc.collect()
    return sys.getallocatedblocks()


def parsing_task(spark, monkeypatch):
    """Return the per-partition function that ``find_elements`` passes to ``mapInArrow``."""
    pages_df = spark.createDataFrame([], "url string, html string")
    monkeypatch.setattr(type(pages_df), "mapInArrow", lambda df, func, schema: func)
    return find_elements(pages_df, {"values": WILDCARD_SELECTOR})


def test_large_input_batch_is_split_into_small_output_batches(spark, monkeypatch):
    urls = [str(number) for number in range(500)]
    input_batch = pa.record_batch(
        {"url": urls, "html": [f"<b>{'x' * 10_000}</b><i>{url}</i>" for url in urls]}
    )
    output_batches = list(parsing_task(spark, monkeypatch)([input_batch]))
    actual = [
        (row["url"], row["values"][0]["text"])
        for batch in output_batches
        for row in batch.to_pylist()
    ]
    assert actual == list(zip(urls, urls)) and max(map(len, output_batches)) <= 50


def test_similar_templates_share_memory():
    finder = ElementFinder([WILDCARD_SELECTOR])
    baseline_blocks = count_allocated_blocks()
    assert {len(finder.find(varied_page(number))[0]) for number in range(500)} == {59}
    assert count_allocated_blocks() - baseline_blocks < 10_000


def test_template_cache_eviction_bounds_memory_without_changing_results(monkeypatch):
    monkeypatch.setattr(markup, "_TEMPLATE_BYTES", 100_000)
    finder = ElementFinder([WILDCARD_SELECTOR])
    baseline_blocks = count_allocated_blocks()
    for page in map(varied_page, range(600)):
        assert finder.find(page) == ElementFinder([WILDCARD_SELECTOR]).find(page)
    assert count_allocated_blocks() - baseline_blocks < 2_000


def test_completed_task_releases_worker_caches(spark, monkeypatch):
    urls = [str(number) for number in range(3000)]
    batch = pa.record_batch(
        {
            "url": urls,
            "html": [f"<b id='{url}'>label {url}</b><i>{url}</i>" for url in urls],
        }
    )
    task = parsing_task(spark, monkeypatch)
    baseline_blocks = count_allocated_blocks()
    gc.disable()
    try:
        assert sum(map(len, task([batch]))) == 3000
        assert sys.getallocatedblocks() - baseline_blocks < 10_000
    finally:
        gc.enable()


def test_large_pages_are_sent_to_python_in_small_arrow_batches(spark, monkeypatch):
    def count_rows(batches):
        return (pa.record_batch({"rows": [len(batch)]}) for batch in batches)

    spark.conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    pages_df = spark.range(0, 200, 1, 1).selectExpr(
        "STRING(id) AS url", "repeat('x', 100000) AS html"
    )
    map_in_arrow = type(pages_df).mapInArrow
    monkeypatch.setattr(
        type(pages_df),
        "mapInArrow",
        lambda df, *_: map_in_arrow(df, count_rows, "rows bigint"),
    )
    batch_sizes = [
        batch.rows
        for batch in find_elements(pages_df, {"values": WILDCARD_SELECTOR}).collect()
    ]
    assert sum(batch_sizes) == 200 and max(batch_sizes) <= 40
