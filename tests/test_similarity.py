"""Test nearest neighbours, Pareto layers and record matching against brute-force results and known pairs."""

from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from carsift.operators import neighbours, space
from carsift.operators.records import deduplicate_engines
from carsift.operators.skyline import with_pareto_layers
from carsift.plans.alternatives import similar_cars
from carsift.plans.quality_sql import DEDUPLICATED_ENGINES
from carsift.plans.shared_sql import BRAND, URL_PATH
from carsift.plans.twins import cross_site_matching, match_across_sites
from carsift.sources.tables import load
from tests.samples import car
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    compute_percent_ranks,
    collect_sorted_rows,
    run_sql,
)

POINT_SCHEMA = "id string, `group` string, position array<double>"


def nearest_by_brute_force(points, k):
    ids, groups, positions = map(np.array, zip(*sorted(points)))
    rows = []
    for point_id, group, position in zip(ids, groups, positions):
        distances = np.sqrt(
            sum(
                (positions[:, axis] - value) ** 2 for axis, value in enumerate(position)
            )
        )
        candidates = np.flatnonzero(groups != group)
        nearest = candidates[np.argsort(distances[candidates], kind="stable")[:k]]
        rows += [
            (point_id, rank, ids[index], distances[index])
            for rank, index in enumerate(nearest, 1)
        ]
    return make_arrow_table(
        rows, "id string, place int, neighbour string, distance double"
    )


def layers_by_brute_force(points, num_layers):
    remaining, rows = np.array(points), []
    for layer in range(1, num_layers + 1):
        dominated = np.array(
            [
                ((remaining >= p).all(axis=1) & (remaining > p).any(axis=1)).any()
                for p in remaining
            ]
        )
        rows += [(*point, layer) for point in remaining[~dominated].tolist()]
        remaining = remaining[dominated]
    return sorted(rows)


def test_similar_cars_match_brute_force(spark, any_tables):
    positions_by_url = compute_percent_ranks(
        f"FROM ({DEDUPLICATED_ENGINES}) WHERE {BRAND} IS NOT NULL", any_tables
    )
    points = [
        (url, url.split("/")[4], position) for url, position in positions_by_url.items()
    ]
    assert_same_rows(similar_cars(spark, any_tables), nearest_by_brute_force(points, 5))


@pytest.mark.usefixtures("large_scale")
def test_neighbour_search_handles_duplicate_points_and_single_group_cluster(
    spark, monkeypatch
):
    monkeypatch.setattr(space, "_PROBES_PER_TASK", 40)
    monkeypatch.setattr(space, "_TIER_BITS", 2)
    rng = np.random.default_rng(0)
    scattered = [(f"g{rng.integers(4)}", rng.integers(0, 9, 3) / 8) for _ in range(300)]
    cluster = [("g0", 0.2 + rng.random(3) / 100) for _ in range(300)]
    duplicates = [
        (f"g{max(0, rng.integers(-60, 20))}", np.full(3, 0.7)) for _ in range(300)
    ]
    points = [
        (f"p{n}", group, list(position))
        for n, (group, position) in enumerate(scattered + cluster + duplicates)
    ]
    neighbours_df = neighbours.find_nearest_in_other_groups(
        make_df(spark, points, POINT_SCHEMA), k=5, cell_rows=24
    )
    assert_same_rows(neighbours_df, nearest_by_brute_force(points, 5))


@pytest.mark.parametrize("groups", ["a", "aaaa", "aaaaaaabb"])
def test_neighbour_search_returns_all_candidates_when_fewer_than_k(spark, groups):
    points = [(f"p{n}", group, [float(n)]) for n, group in enumerate(groups)]
    neighbours_df = neighbours.find_nearest_in_other_groups(
        make_df(spark, points, POINT_SCHEMA), k=5, cell_rows=2
    )
    assert_same_rows(neighbours_df, nearest_by_brute_force(points, 5))


@pytest.mark.parametrize(
    "opposed", [False, True], ids=["narrow layers", "layers wider than a block"]
)
def test_pareto_layers_match_brute_force_across_blocks(spark, opposed):
    points = np.random.default_rng(0).integers(0, 40, (1500, 3))
    if opposed:
        points[:, 2] = points[:, 2] % 4 - points[:, 0] - points[:, 1]
    points = points.tolist() + points[:200].tolist()
    layers_df = with_pareto_layers(
        make_df(spark, points, "x int, y int, z int"),
        ["x", "y", "z"],
        3,
        block_rows=400,
    )
    assert collect_sorted_rows(layers_df) == layers_by_brute_force(points, 3)


def test_cell_index_adds_tiers_until_cell_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(space, "_TIER_BITS", 2)
    points_df = spark.range(3000).selectExpr(
        "array(IF(id % 3 = 0, DOUBLE('-inf'), exp(id % 70)), DOUBLE(id)) AS position"
    )
    cell_sizes = [
        row["count"]
        for row in space.CellIndex(points_df, 30)
        .located.groupBy("cell")
        .count()
        .collect()
    ]
    assert sum(cell_sizes) == 3000 and max(cell_sizes) <= 60


def precision_and_recall(pairs_df, tables):
    same_path_sql = f"SELECT list(url ORDER BY url) FROM ({DEDUPLICATED_ENGINES}) WHERE {URL_PATH} <> '' GROUP BY {URL_PATH}"
    true_pairs = {
        pair
        for (urls,) in collect_sorted_rows(run_sql(same_path_sql, tables))
        for pair in combinations(urls, 2)
    }
    predicted_pairs = collect_sorted_rows(pairs_df)
    assert all(0 <= similarity <= 1 for _, _, similarity in predicted_pairs)
    true_positives = true_pairs & {
        (url, other_url) for url, other_url, _ in predicted_pairs
    }
    return len(true_positives) / len(predicted_pairs), len(true_positives) / len(
        true_pairs
    )


def test_matching_finds_pairs_with_same_url_path(spark, tables):
    assert min(precision_and_recall(cross_site_matching(spark, tables), tables)) >= 0.98


def test_matching_handles_cars_with_missing_attributes(spark, tables):
    null_tenths = dict.fromkeys("length height trunk cc hp acc seats".split(), 2)
    null_tenths |= dict.fromkeys("width vmax year_from doors weight fuel".split(), 1)
    sparse_columns = {
        name: F.expr(f"IF(pmod(hash(url), 10) < {tenths}, NULL, {name})")
        for name, tenths in null_tenths.items()
    }
    engines_df = (
        deduplicate_engines(load(spark, tables, "cars"))
        .filter("url LIKE '%//%/%'")
        .withColumns(sparse_columns)
    )
    assert min(precision_and_recall(match_across_sites(engines_df), tables)) >= 0.95


@pytest.mark.usefixtures("large_scale")
def test_matching_distributes_skewed_key_across_partitions(spark):
    rows = [
        car(f"https://{site}/engine", weight=1200 + site % 20 // 19)
        for site in range(2000)
    ]
    pairs_df = match_across_sites(make_df(spark, rows, "cars"))
    partition_sizes = [
        row["count"]
        for row in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000 * 1999 // 2 and max(
        partition_sizes
    ) < 0.5 * sum(partition_sizes)


def test_matching_tolerates_spelling_but_rejects_engine_variants_rebadges_and_ambiguous_matches(
    spark,
):
    name = "Żuraw Lot II Hatchback 1.6 Turbo 100KM"
    cars = {
        "a/1": car(name=name),
        "b/2": car(name="ŻURAW  LOT II HB 1,6T 100 KM", weight=1205, trunk=None),
        "b/sibling": car(name=name.replace("100KM", "105KM"), hp=105),
        "c/badge": car(name=name.replace("Żuraw Lot", "Other Make")),
        "d/look-alike-1": car(name=name),
        "d/look-alike-2": car(name=name),
        "g/near-look-alike-1": car(name=name),
        "g/near-look-alike-2": car(name=name, length=4201),
        "e/blank": {},
        "f/blank": {},
    }
    rows = [{**record, "url": f"https://{address}"} for address, record in cars.items()]
    pairs_df = match_across_sites(make_df(spark, rows, "cars"))
    assert collect_sorted_rows(pairs_df.drop("similarity")) == [
        ("https://a/1", "https://b/2")
    ]


def test_matching_finds_correct_pair_among_engines_with_same_name(spark):
    rows = [
        car(f"https://a/{n}", cc=1000 * n, hp=70 * n, vmax=100 * n, weight=900 * n)
        for n in range(1, 6)
    ]
    matching_record = {
        **rows[1],
        "url": "https://b/2",
        "length": None,
        "height": 1481,
        "trunk": None,
    }
    pairs_df = match_across_sites(make_df(spark, [*rows, matching_record], "cars"))
    assert collect_sorted_rows(pairs_df.drop("similarity")) == [
        ("https://a/2", "https://b/2")
    ]
