"""Small synthetic input tables covering a wide range of edge cases.

Values are sampled from short lists so that ties, duplicates and boundary values occur often.
All malformed HTML and JSON here is intentional.
"""

import random

from tests.samples import (
    INDEX_PATH,
    SITE,
    brands,
    car,
    choices,
    engine_documents,
    engine_path,
    engines,
    fetch,
    fuel_block_html,
    record_to_json,
    line,
    page_row,
    parameter_html,
)

SITES = (SITE, "https://spalanie.example", "https://dane-techniczne.example")
PATHS = [
    engine_path(engine, brand, model)
    for engine in ("1", "2", "spalanie")
    for brand in "bcż"
    for model in "mn"
]
EDGE_CASE_URLS = (
    None,
    "",
    "x",
    SITE,
    f"{SITE}/",
    f"{SITE}{INDEX_PATH}b",
    f"{SITE}{INDEX_PATH}/m/silnik-1/",
    "/dane-techniczne/b",
)

_VARIANTS = {
    "name": [
        "",
        "Auto Sedan",
        "Auto Sportwagon",
        "Żuraw 🚗",
        'A "b" \\ c',
        " Auto\tKombi ",
        "Auto Hatchback",
    ],
    "doors": [3, 6],
    "seats": [7],
    "length": [3849, 3850, 4500, 42000, 0],
    "width": [1700, 0],
    "height": [1500, -1],
    "trunk": [384, 385, 450, 500, 2_147_483_647],
    "year_from": [2008, 2009, 2013, 2014, -2_147_483_648],
    "year_to": [2005, 2012, 2_147_483_647],
    "cc": [1249, 1250, 1850, 1851, 0],
    "fuel": ["diesel", "", "Benzynowy"],
    "hp": [80, 81, 149, 150],
    "vmax": [180, 200, 220],
    "acc": [0.0, 8.5, 11.9, 12.0],
    "weight": [0, 1100, 1400, 1401],
    "fuel_reports_count": [0, 5, 30, 2_147_483_647],
    "fuel_avg": [5.5, 6.0, 67.0, 0.0],
    "lpg_fuel_avg": [8.5, 9.0, 0.0],
    "lpg_reports_count": [5, 9, 0],
    "rating_count": [4, 5, 50, 2_147_483_647],
    "rating": [3.99, 4.0, 4.25, 4.8],
}
_TEXTS = (
    *(
        "",
        " ",
        "5",
        "+5",
        "-5",
        "4/5",
        "5.5",
        "5,",
        ",5",
        ",",
        "-",
        "6-7",
        "6,5-7,0",
        "NaN",
        "1e3",
        "2147483648",
    ),
    *(
        "4250 mm",
        "mm",
        "4 250 mm",
        "4250\N{NO-BREAK SPACE}mm",
        " 385\tl\n",
        "1590 cm3",
        "122KM",
        "122 KM",
        "10,5 s",
    ),
    *(
        "od 2009 do 2013 roku",
        "od  2009 roku",
        "od 2009 do 2013",
        "2009",
        "od x do y roku",
        "Brak ocen",
        "٥",
    ),
)
_FIELDS = "name fuel doors length trunk years cc hp acc fuel_avg fuel_reports_count rating rating_count other".split()
_EDGE_CASE_LINES = (
    "",
    " \t",
    "{}",
    "[]",
    "null",
    "done",
    '{"url":"x"} 1',
    '{"doors":"5"}',
    '{"hp":1.0}',
    '{"Url":[1]}',
)


def build_edge_case_tables(seed):
    """Return a mapping from table name to a list of generated rows."""
    rng = random.Random(seed)
    cars = [_generate_car(rng) for _ in range(260)] + [car()] * 60 + [{}]
    request_paths = [
        *PATHS,
        None,
        "",
        INDEX_PATH,
        PATHS[0].upper(),
        "/oceny/b/m/silnik-1/",
    ]
    return {
        "cars": cars,
        "car_lines": _lines(rng),
        "site_pages": _generate_pages(rng),
        "page_fetches": _generate_fetches(rng),
        "crawl_requests": [
            (request_id, rng.choice(SITES), rng.choice(request_paths))
            for request_id in range(120)
        ],
        "field_texts": _generate_field_texts(rng),
        "buyer_profiles": _PROFILES,
        "pages": [
            (1, "u", '<nav><a href="/x?a&amp;b">x</a><a>y</a></nav><h1></h1>'),
            (2, None, None),
            (3, "u", ""),
        ],
    }


_PROFILES = [
    {"profile_id": 1},
    {
        "profile_id": 2,
        "excluded_terms": [None],
        "bounds": [None],
        "top_n": 3,
        "prefer_newer": True,
    },
    {
        "profile_id": 3,
        "excluded_terms": ["Sedan", None, "."],
        "fuel": "benzynowy",
        "weights": {"vmax": 2, "acc": 0},
    },
    {"profile_id": 4, "excluded_terms": [""]},
    {"profile_id": 5, "fuel": "", "top_n": 0},
    {
        "profile_id": 6,
        "bounds": [("hp", 81.0, None), ("hp", 90.0, 149.0), ("year_to", None, None)],
        "top_n": 5000,
    },
    {"profile_id": 7, "bounds": [("HP", None, None)]},
    {"profile_id": 8, "bounds": [("name", None, None)]},
    {"profile_id": 9, "bounds": [(None, 0.0, 1.0)]},
    {"profile_id": 10, "bounds": [("acc", 12.0, 8.0)], "excluded_terms": []},
]


def _generate_car(rng, oddness=0.16):
    url = (
        rng.choice(EDGE_CASE_URLS)
        if rng.random() < 0.15
        else rng.choice(SITES) + rng.choice(PATHS)
    )
    overrides = {
        name: rng.choice([*options, None])
        for name, options in _VARIANTS.items()
        if rng.random() < oddness
    }
    lpg_fields = (
        {"lpg_fuel_avg": 9.5, "lpg_reports_count": 6} if rng.random() < 0.5 else {}
    )
    return car(url, **{**lpg_fields, **overrides})


def _lines(rng):
    contents = []
    for _ in range(300):
        record = _generate_car(rng, oddness=rng.choice([0, 0.1]))
        if record["url"] and rng.random() < 0.3:
            record["url"] += "new/"
        text = record_to_json(record)
        contents.append(
            rng.choice([text] * 8 + [text[:40], rng.choice(_EDGE_CASE_LINES)])
        )
    rows = [
        line(line_id, text, rng.choice([0, 1, 3, 4]), rng.choice("abcde"))
        for line_id, text in enumerate(contents)
    ]
    return [
        *rows,
        line(1000, "", run=2, file_name="blank"),
        line(1001, "{", run=5, file_name="cut"),
    ]


def _maybe_corrupt_html(rng, html):
    extra_params = (
        parameter_html("Długość", "4 365 mm"),
        parameter_html("Masa", "1"),
        parameter_html("Wysokość", "1", editable=False),
    )
    corrupt_variants = [
        None,
        "",
        rng.choice(extra_params) + html,
        fuel_block_html("LPG", "x", None) + html,
        html + html,
    ]
    return rng.choice([html] * 12 + corrupt_variants)


def _generate_documents(rng):
    return {
        path: _maybe_corrupt_html(rng, html)
        for spec_path in PATHS
        for path, html in engine_documents(spec_path, _generate_car(rng))
    }


def _generate_pages(rng):
    rows = []
    listings = [
        f"{INDEX_PATH}{name}/"
        for name in ("b", "c", "b/m", "b/n", "c/m", "b/m/i", "b/m/ii", "b/m/i/x")
    ]
    link_targets = [*listings, *listings, None, "/gone/", f"{SITE}{INDEX_PATH}b/"]
    for site in SITES:
        documents = {
            INDEX_PATH: brands(*listings[:4], listings[0], "/gone/", None),
            "": "<h1>Start</h1>",
        }
        documents |= _generate_documents(rng)
        for i, path in enumerate(listings):
            child_links = (
                choices(*rng.choices(link_targets, k=4))
                if i < 2 or rng.random() < 0.3
                else ""
            )
            documents[path] = child_links + engines(
                *rng.choices([*PATHS, None, "/gone/"], k=rng.choice([0, 5, 5]))
            )
        for path, html in documents.items():
            if path == INDEX_PATH or rng.random() < 0.93:
                rows.append(
                    page_row(
                        path,
                        html,
                        site,
                        rng.choice(["b", "c", "", None]),
                        rng.choice([0, 1200]),
                    )
                )
    return rows


def _generate_fetches(rng):
    versions = [_generate_documents(rng), _generate_documents(rng)]
    paths = [*list(versions[0])[:18], *list(versions[0])[-3:], f"{INDEX_PATH}b/m/"]
    rows = []
    for fetch_id in rng.sample(range(900), 900):
        path, site = rng.choice(paths + [paths[2]] * 10), rng.choice(SITES[:2])
        html = rng.choice(versions).get(
            path, engines(engine_path(rng.choice("1xyz")), None)
        )
        status = rng.choice([200] * 9 + [None, 301, 302, 308, 404, 410, 500])
        redirect_to = rng.choice([None, *(site + target_path for target_path in paths)])
        seconds = 300 * rng.randrange(30) + rng.choice([0, 0, 1])
        delay = rng.choice([0, 0, 3600, 3601, 200_000])
        rows.append(
            fetch(fetch_id, path, seconds, status, html, redirect_to, delay, site)
        )
    return rows + rng.sample(rows, 60)


def _generate_field_texts(rng):
    urls = [
        site + path
        for site in SITES[:2]
        for spec_path in PATHS[-8:]
        for path, _ in engine_documents(spec_path, car())
    ]
    keys = [
        (url, field, pos) for url in urls[:-1] for field in _FIELDS for pos in range(3)
    ]
    rows = [(*key, rng.choice(_TEXTS)) for key in keys if rng.random() < 0.6]
    return rng.sample(rows, len(rows)) + rng.sample(rows, 100)
