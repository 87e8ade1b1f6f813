"""Schemas for the car record and the input tables."""

RECORD_TYPES = {
    "url": "string",
    "name": "string",
    "doors": "bigint",
    "seats": "bigint",
    "length": "bigint",
    "width": "bigint",
    "height": "bigint",
    "trunk": "bigint",
    "year_from": "bigint",
    "year_to": "bigint",
    "cc": "bigint",
    "fuel": "string",
    "hp": "bigint",
    "vmax": "bigint",
    "acc": "double",
    "weight": "bigint",
    "fuel_reports_count": "bigint",
    "fuel_avg": "double",
    "lpg_fuel_avg": "double",
    "lpg_reports_count": "bigint",
    "rating_count": "bigint",
    "rating": "double",
}

RECORD_COLUMNS = tuple(RECORD_TYPES)
VALUE_COLUMNS = RECORD_COLUMNS[1:]
NUMERIC_COLUMNS = tuple(
    name for name, dtype in RECORD_TYPES.items() if dtype != "string"
)
TECHNICAL_COLUMNS = RECORD_COLUMNS[
    RECORD_COLUMNS.index("doors") : RECORD_COLUMNS.index("weight") + 1
]
RECORD_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in RECORD_TYPES.items())

# Maps each column name to its key in JSON Lines files.
JSON_KEYS = {name: name.replace("_", "-") for name in RECORD_COLUMNS}

TABLE_SCHEMAS = {
    "site_pages": "url string, brand string, fetched_at timestamp, html string",
    "redesign_pages": "url string, brand string, fetched_at timestamp, html string",
    "page_fetches": (
        "fetch_id bigint, url string, fetched_at timestamp, logged_at timestamp, "
        "status int, redirect_to string, html string"
    ),
    "crawl_requests": "request_id bigint, site string, path string",
    "field_texts": "url string, field string, pos int, text string",
    "cars": RECORD_SCHEMA,
    "car_lines": "line_id bigint, file_name string, run_at timestamp, json_text string",
    "buyer_profiles": (
        "profile_id bigint, excluded_terms array<string>, fuel string, "
        "bounds array<struct<attr string, low double, high double>>, "
        "weights struct<year_from double, weight double, acc double, cc double, "
        "fuel_avg double, trunk double, rating double, vmax double>, "
        "prefer_newer boolean, top_n int"
    ),
    "pages": "page_id bigint, url string, html string",
}
