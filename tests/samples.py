"""Test data builders for synthetic cars, pages, lines and fetches."""

import json
from datetime import UTC, datetime, timedelta

from carsift.schema import JSON_KEYS

SITE = "https://a.example"
INDEX_PATH = "/dane-techniczne/"
START_TIME = datetime(2024, 3, 1, tzinfo=UTC)

_PASSING_CAR = {
    "name": "Auto",
    "doors": 5,
    "seats": 5,
    "length": 4200,
    "width": 1750,
    "height": 1480,
    "trunk": 400,
    "year_from": 2010,
    "year_to": None,
    "cc": 1600,
    "fuel": "benzynowy",
    "hp": 100,
    "vmax": 190,
    "acc": 10.0,
    "weight": 1200,
    "fuel_reports_count": 10,
    "fuel_avg": 7.0,
    "lpg_fuel_avg": None,
    "lpg_reports_count": None,
    "rating_count": 10,
    "rating": 4.5,
}


def at(seconds=0, days=0):
    """Return the timestamp at the given offset from the start of the synthetic crawl."""
    return START_TIME + timedelta(days=days, seconds=seconds)


def engine_path(engine="1", brand="b", model="m"):
    return f"{INDEX_PATH}{brand}/{model}/silnik-{engine}/"


def car(url=SITE + engine_path(), **values):
    """Build a car record that passes the default filters, then apply the overrides in ``values``."""
    return {"url": url, **_PASSING_CAR, **values}


def record_to_json(record):
    return json.dumps({JSON_KEYS[name]: value for name, value in record.items()})


def line(line_id, content, run=0, file_name="part.json"):
    """Build a car_lines row from a record or raw text."""
    return (
        line_id,
        file_name,
        at(days=run),
        content if isinstance(content, str) else record_to_json(content),
    )


def page_row(path, html, site=SITE, brand="b", seconds=0):
    """Build a site_pages row."""
    return site + path, brand, at(seconds), html


def fetch(
    fetch_id, path, seconds, status=200, html="", redirect_to=None, delay=0, site=SITE
):
    """Build a page_fetches row."""
    return (
        fetch_id,
        site + path,
        at(seconds),
        at(seconds + delay),
        status,
        redirect_to,
        html,
    )


def listing_html(css_class, *hrefs):
    anchors = "".join(
        "<a>soon</a>" if href is None else f'<a href="{href}">link</a>'
        for href in hrefs
    )
    return f'<div class="{css_class}">{anchors}</div>'


def brands(*hrefs):
    return listing_html("mark-list", *hrefs)


def choices(*hrefs):
    return listing_html("car-selector-box-row", *hrefs)


def engines(*hrefs):
    return listing_html("engine-box", *hrefs)


def parameter_html(label, value, editable=True):
    edit_marker = '<span class="dt-param-edit"></span>' if editable else ""
    return f'<div class="row"><div>{label}</div><div>{edit_marker}<span class="dt-param-value">{value}</span></div></div>'


def spec_texts(record):
    """Map spec page labels to display text for the record's non-null values."""
    years_template = (
        "od {year_from} roku"
        if record["year_to"] is None
        else "od {year_from} do {year_to} roku"
    )
    field_formats = {
        "year_from": ("Produkowany", years_template),
        "fuel": ("Typ silnika", "{fuel}"),
        "doors": ("Liczba drzwi", "{doors}"),
        "seats": ("Liczba miejsc", "{seats}"),
        "length": ("Długość", "{length} mm"),
        "width": ("Szerokość", "{width} mm"),
        "height": ("Wysokość", "{height} mm"),
        "trunk": ("Minimalna pojemność bagażnika", "{trunk} l"),
        "cc": ("Pojemność skokowa", "{cc} cm<sup>3</sup>"),
        "hp": ("Moc silnika", "{hp} KM"),
        "vmax": ("Prędkość maksymalna", "{vmax} km/h"),
        "acc": ("Przyspieszenie (od 0 do 100km/h)", "{acc} s"),
        "weight": ("Minimalna masa własna pojazdu", "{weight} kg"),
    }
    return {
        label: template.format(**record).replace(".", ",")
        for column, (label, template) in field_formats.items()
        if record[column] is not None
    }


def title(record):
    return f'<h1 class="site-title">Dane techniczne {record["name"] or ""}</h1>'


def spec_html(record):
    return title(record) + "".join(
        parameter_html(label, text) for label, text in spec_texts(record).items()
    )


def fuel_block_html(heading, count, average):
    metrics = {"Liczba raportów:": count, "Średnia z powyższych": average}
    return f"<h3>{heading}</h3>" + "".join(
        f'<div>{label}</div><div class="sateh-right"><div class="satehr-small">{value}</div></div>'
        for label, value in metrics.items()
        if value is not None
    )


def fuel_html(record):
    petrol_html = fuel_block_html(
        "Benzyna", record["fuel_reports_count"] or "", record["fuel_avg"] or "-"
    )
    return petrol_html + fuel_block_html(
        "LPG", record["lpg_reports_count"], record["lpg_fuel_avg"]
    )


def rating_html(record):
    badge = f'<div>Średnia ocena</div><span><div class="badge">{record["rating"] or ""}</div></span>'
    return f"<h2>Zebrano <b>{record['rating_count']}</b> ocen tego auta</h2>{badge}"


def engine_documents(spec_path, record):
    """Return (path, html) pairs for a record's spec, fuel and rating pages."""
    fuel_path = spec_path.replace("dane-techniczne", "spalanie")
    rating_path = fuel_path.replace("spalanie", "oceny")
    return [
        (spec_path, spec_html(record)),
        (fuel_path, fuel_html(record)),
        (rating_path, rating_html(record)),
    ]


def build_site_pages(records):
    """Build site_pages rows for a valid catalog of the records' brands, models and engines."""
    tree, pages = {}, []
    for record in records:
        path = record["url"].removeprefix(SITE)
        brand, model = path.split("/")[2:4]
        tree.setdefault(f"{INDEX_PATH}{brand}/", {}).setdefault(
            f"{INDEX_PATH}{brand}/{model}/", []
        ).append(path)
        pages += [
            page_row(*document, brand=brand)
            for document in engine_documents(path, record)
        ]
    for brand, models in tree.items():
        pages += [
            page_row(brand, choices(*models)),
            *(page_row(model, engines(*paths)) for model, paths in models.items()),
        ]
    return [page_row(INDEX_PATH, brands(*tree)), *pages]
