"""DuckDB reference queries for ``filtering``, including the default buyer's filters."""

_EXCLUDED_NAMES = (
    "Renault Thalia",
    "Dacia Logan",
    "Nissan Note",
    "Sedan",
    "Kombi",
    "Tourer",
    "Wagon",
    "Variant",
)

# Each entry is (column, predicate, distance of a failing value from the threshold).
CLAUSES = (
    *(("name", f"NOT contains(name, '{term}')", "NULL") for term in _EXCLUDED_NAMES),
    ("seats", "seats = 5", "abs(seats - 5)"),
    ("doors", "doors >= 5", "5 - doors"),
    ("fuel", "fuel = 'benzynowy'", "NULL"),
    ("cc", "cc <= 1850", "cc - 1850"),
    ("acc", "acc < 12", "acc - 12"),
    ("fuel_avg", "fuel_avg IS NOT NULL", "NULL"),
    ("trunk", "trunk >= 385", "385 - trunk"),
    ("rating", "rating IS NOT NULL", "NULL"),
    ("rating", "rating >= 4", "4 - rating"),
    ("weight", "weight <= 1400", "weight - 1400"),
    ("hp", "hp > 80 AND hp < 150", "greatest(80 - hp, hp - 150)"),
    (
        "year_from",
        "year_from BETWEEN 2008 AND 2013",
        "greatest(2008 - year_from, year_from - 2013)",
    ),
    ("rating_count", "rating_count >= 5", "5 - rating_count"),
    ("fuel_reports_count", "fuel_reports_count >= 5", "5 - fuel_reports_count"),
    (
        "length",
        "length BETWEEN 3850 AND 4500",
        "greatest(3850 - length, length - 4500)",
    ),
    ("vmax", "vmax >= 180", "180 - vmax"),
)

SHORTLIST_PREDICATE = " AND ".join(condition for _, condition, _ in CLAUSES)

_CLAUSE_CHECKS = ", ".join(
    f"""{{clause: {number}, attr: '{attr}', failed: ({condition}) IS NOT TRUE, absent: {attr} IS NULL,
        value: {"NULL" if attr in ("name", "fuel") else attr}::DOUBLE, gap: ({gap})::DOUBLE}}"""
    for number, (attr, condition, gap) in enumerate(CLAUSES, 1)
)

# One row per car and clause, with the list of all clauses that the car fails.
CLAUSE_RESULTS = f"""
    SELECT * EXCLUDE (tests), [test.clause FOR test IN tests IF test.failed] AS failures, unnest(tests, max_depth := 2)
    FROM (SELECT *, [{_CLAUSE_CHECKS}] AS tests FROM cars)"""


def _filter_by_attrs_sql(*attrs: str) -> str:
    return "SELECT * FROM cars WHERE " + " AND ".join(
        condition for attr, condition, _ in CLAUSES if attr in attrs
    )


SHORTLIST = f"SELECT * FROM cars WHERE {SHORTLIST_PREDICATE}"

FILTER_FUNNEL = f"""
    SELECT clause, attr, count(*) FILTER (failed) AS failing, count(*) FILTER (failed AND absent) AS failing_null,
        count(*) FILTER (failures = [clause]) AS failing_only,
        count(*) FILTER (len(failures) = 0 OR failures[1] > clause) AS remaining
    FROM ({CLAUSE_RESULTS}) GROUP BY clause, attr"""

NEAR_MISSES = f"SELECT url, name, clause, attr, value, gap FROM ({CLAUSE_RESULTS}) WHERE failures = [clause]"

EXCLUDE_NAMES = _filter_by_attrs_sql("name")
FILTER_EQUAL = _filter_by_attrs_sql("seats", "fuel")
FILTER_THRESHOLDS = _filter_by_attrs_sql(
    "doors", "cc", "acc", "trunk", "rating", "weight", "vmax"
)
FILTER_RANGES = _filter_by_attrs_sql("hp", "year_from", "length")
FILTER_SUPPORT = _filter_by_attrs_sql("rating_count", "fuel_reports_count")
FILTER_PRESENT = "SELECT * FROM cars WHERE fuel_avg IS NOT NULL AND trunk IS NOT NULL AND rating IS NOT NULL"
