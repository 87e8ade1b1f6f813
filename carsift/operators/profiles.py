"""Match cars against a table of saved buyer profiles."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from carsift.functions.sql import all_of, listed, literal
from carsift.operators.joins import join_lookup
from carsift.schema import NUMERIC_COLUMNS
from carsift.sources.folders import materialize


def prepare_profiles(profiles: DataFrame) -> DataFrame:
    """Flatten each profile's bounds into one ``<column>_low`` and ``<column>_high`` per numeric column.

    Matching then needs only simple comparisons. Both limits are null for a column with no bounds.
    Profiles with a bound on anything other than a numeric column can never match and are dropped.
    """
    bounds = "array_compact(coalesce(bounds, array()))"
    limit_exprs = []
    for name in NUMERIC_COLUMNS:
        column_bounds = f"filter({bounds}, b -> b.attr = {literal(name)})"
        limit_exprs.append(
            f"array_max(transform({column_bounds}, b -> coalesce(b.low, {literal(-math.inf)}))) AS {name}_low"
        )
        limit_exprs.append(
            f"array_min(transform({column_bounds}, b -> coalesce(b.high, {literal(math.inf)}))) AS {name}_high"
        )
    has_valid_bounds = f"forall({bounds}, b -> (b.attr IN ({listed(map(literal, NUMERIC_COLUMNS))})) IS TRUE)"
    prepared_profiles = profiles.filter(has_valid_bounds).selectExpr(
        "* EXCEPT (excluded_terms, fuel, bounds)",
        "array_compact(coalesce(excluded_terms, array())) AS excluded_terms",
        "coalesce(concat('=', fuel), '*') AS fuel_key",
        *limit_exprs,
    )
    return materialize(prepared_profiles, "profiles")


def match_profiles(
    cars: DataFrame, prepared_profiles: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per matching car and profile, with ``profile_id`` and the profile columns in ``keep``.

    The join key limits each car to the profiles that require its fuel type or accept any fuel.
    """
    keyed_cars = cars.selectExpr(
        "*", "explode(array(concat('=', fuel), '*')) AS fuel_key"
    )
    within_bounds = all_of(
        f"{name}_low IS NULL OR ({name} >= {name}_low AND {name} <= {name}_high)"
        for name in NUMERIC_COLUMNS
    )
    return (
        join_lookup(keyed_cars, prepared_profiles, ["fuel_key"])
        .filter(
            f"{within_bounds} AND forall(excluded_terms, term -> NOT contains(name, term))"
        )
        .select("profile_id", *keep, *cars.columns)
    )
