"""Link graph analysis of the crawl: page depth, PageRank and redirect resolution."""

from pyspark.sql import DataFrame, SparkSession

from carsift.catalog import CAR_CATALOG, SiteCatalog
from carsift.functions.fetches import IS_DEFINITIVE, FETCH_ORDER, IS_REDIRECT
from carsift.functions.markup import Selector
from carsift.functions.urls import resolve_link, extract_path
from carsift.operators.extraction import find_elements, filter_stored_pages
from carsift.operators.graph import follow_chains, page_rank, shortest_depths
from carsift.operators.joins import join_lookup
from carsift.operators.ordering import latest_per_key
from carsift.operators.walk import explode_links
from carsift.plans.links import materialize_links
from carsift.sources.folders import materialize
from carsift.sources.tables import load


def compute_link_depths(
    pages: DataFrame, catalog: SiteCatalog = CAR_CATALOG
) -> DataFrame:
    """Return the depth and parent of each stored page reachable from an index page via catalog links."""
    page_links = materialize_links(pages, catalog)
    edges = (
        explode_links(page_links, catalog)
        .select("url", resolve_link())
        .toDF("source", "target")
    )
    roots = page_links.filter(extract_path() == catalog.index_path).selectExpr(
        "url AS node"
    )
    depths = shortest_depths(roots, edges).toDF("url", "depth", "parent_url")
    return depths.join(page_links.select("url"), "url", "left_semi")


def compute_pagerank(
    pages: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each stored page's PageRank over all links between stored pages, scaled to a mean of 1."""
    anchors = find_elements(
        filter_stored_pages(pages).select("url", "html"),
        {"anchors": Selector("a", attribute="href")},
    )
    # Materialize to keep the generated IDs stable, so iterations can shuffle integers instead of URLs.
    nodes = materialize(
        anchors.selectExpr(
            "monotonically_increasing_id() AS node",
            "url",
            "array_distinct(array_compact(anchors.text)) AS hrefs",
        ),
        "pages",
    )
    links = nodes.selectExpr(
        "node AS source", "url", "explode(hrefs) AS href"
    ).withColumn("url", resolve_link())
    edges = join_lookup(
        links, nodes.selectExpr("url", "node AS target"), ["url"]
    ).filter("source <> target")
    ranks = page_rank(nodes.select("node"), edges, damping, tolerance)
    return nodes.join(ranks, "node").selectExpr(
        "url", "in_links", "out_links", "rank AS priority"
    )


def resolve_redirects(fetches: DataFrame) -> DataFrame:
    """Resolve each URL whose latest definitive response is a redirect to its final URL, or mark it as a 'loop'."""
    responses = fetches.filter(IS_DEFINITIVE).selectExpr(
        "url AS node", *FETCH_ORDER, f"IF({IS_REDIRECT}, redirect_to, NULL) AS target"
    )
    return follow_chains(
        latest_per_key(responses, ["node"], FETCH_ORDER).filter("target IS NOT NULL")
    ).selectExpr(
        "node AS url",
        "IF(target IS NULL, 'loop', 'resolved') AS outcome",
        "target AS final_url",
        "INT(hops) AS hops",
    )


def link_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traverse each catalog with no depth limit, including pages that the fixed five-level traversal misses."""
    return compute_link_depths(load(spark, data_dir, "site_pages", spread=True))


def crawl_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pages by PageRank so the highest-ranked can be recrawled first."""
    return compute_pagerank(load(spark, data_dir, "site_pages", spread=True))


def redirect_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve redirected URLs to their final targets so outdated links can still be matched to pages."""
    return resolve_redirects(load(spark, data_dir, "page_fetches"))
