"""Tests comparing the iterative graph algorithms with exact solutions on synthetic graphs."""

import random
import re

import numpy as np
import pytest

from carsift.operators.graph import connected_components, follow_chains, shortest_depths
from carsift.plans.link_graph import crawl_priority, compute_pagerank
from tests.samples import listing_html, page_row
from tests.support import make_df, collect_sorted_rows, run_sql

EDGE_SCHEMA = "source bigint, target bigint"


def assert_is_page_rank(result_df, html_by_url):
    url_index = {url: i for i, url in enumerate(sorted(html_by_url))}
    adjacency = np.zeros((len(url_index), len(url_index)))
    for url, html in html_by_url.items():
        for href in re.findall(
            r"""(?i)href=["']([^"']*)""", re.sub("<script>.*?</script>", "", html)
        ):
            target = "/".join(url.split("/")[:3]) + href.replace("&amp;", "&")
            if target in url_index and target != url:
                adjacency[url_index[target], url_index[url]] = 1
    out_degrees = adjacency.sum(axis=0)
    transition_matrix = np.where(
        out_degrees > 0, adjacency / np.maximum(out_degrees, 1), 1 / len(url_index)
    )
    expected_ranks = np.linalg.solve(
        np.eye(len(url_index)) - 0.85 * transition_matrix, np.full(len(url_index), 0.15)
    )

    urls, actual_in_degrees, actual_out_degrees, priorities = zip(
        *collect_sorted_rows(result_df)
    )
    assert (urls, actual_in_degrees, actual_out_degrees) == (
        tuple(url_index),
        tuple(adjacency.sum(axis=1)),
        tuple(out_degrees),
    )
    assert priorities == pytest.approx(expected_ranks, rel=0.001)
    assert sum(priorities) == pytest.approx(len(url_index))


def test_crawl_priority_matches_pagerank_on_sample_snapshot(spark, small_tables):
    html_by_url = dict(
        collect_sorted_rows(
            run_sql(
                "SELECT url, html FROM site_pages WHERE html IS NOT NULL", small_tables
            )
        )
    )
    assert_is_page_rank(crawl_priority(spark, small_tables), html_by_url)


def test_pagerank_handles_spider_traps_dangling_nodes_and_invalid_links(spark):
    hrefs_by_path = {
        f"/{i}": [f"/{i + 1}", f"/{i + 1}", f"/{i}", "/gone"] for i in range(12)
    }
    hrefs_by_path |= {
        "/12": ["/trap"],
        "/trap": ["/12"],
        "/alone": [],
        "": ["/0", "/alone", "/null"],
        "/home": [""],
    }
    pages = [
        page_row(path, listing_html("any", None, *hrefs))
        for path, hrefs in hrefs_by_path.items()
    ]
    result_df = compute_pagerank(
        make_df(spark, [*pages, page_row("/null", None)], "site_pages")
    )
    assert_is_page_rank(result_df, {url: html for url, _, _, html in pages})


def test_shortest_depths_has_no_depth_limit(spark):
    edges_df = make_df(
        spark,
        [(n, n + 1) for n in range(15)] + [(n, 0) for n in range(15)] + [(99, 3)],
        EDGE_SCHEMA,
    )
    depths_df = shortest_depths(spark.range(1).toDF("node"), edges_df)
    assert collect_sorted_rows(depths_df) == [
        (0, 0, None),
        *((n, n, n - 1) for n in range(1, 16)),
    ]


def test_follow_chains_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = [(n, n + 1) for n in range(300)]
    cycles = [(1000 + n, 1000 + (n + 1) % 37) for n in range(37)] + [
        (2000, 1005),
        (3000, 3000),
    ]
    resolved_df = follow_chains(
        make_df(spark, chain + cycles, "node bigint, target bigint")
    )
    assert collect_sorted_rows(resolved_df) == [(n, 300, 300 - n) for n, _ in chain] + [
        (n, None, None) for n, _ in cycles
    ]


def test_connected_components_on_long_path_star_and_pairs(spark):
    nodes = random.Random(0).sample(range(10_000), 1000)
    path = nodes[:500]
    star = nodes[500:900]
    pair_nodes = nodes[900:]
    pairs = list(zip(pair_nodes[::2], pair_nodes[1::2]))
    edges = [*zip(path, path[1:]), *((star[0], leaf) for leaf in star), *pairs, *pairs]
    nodes_by_component = {}
    for node, component in collect_sorted_rows(
        connected_components(make_df(spark, edges, EDGE_SCHEMA))
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == sorted(
        map(sorted, [path, star, *pairs])
    )
    assert all(
        component in members for component, members in nodes_by_component.items()
    )
