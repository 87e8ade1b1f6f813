"""Site layout definitions, and the layout configuration for the Polish car catalogues."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from carsift.functions.cleaning import NumberRule, TextRule, ValueRule
from carsift.functions.markup import Selector
from carsift.functions.urls import extract_path


@dataclass(frozen=True)
class FieldRule:
    """Extraction rule for a field: the elements matching ``selector``, filtered by label or text.

    ``label_is`` is an exact match on the label. ``label_has`` and ``text_has`` are case-insensitive
    substring matches on the label and the element's text, respectively.
    """

    name: str
    selector: Selector
    label_is: str | None = None
    label_has: str | None = None
    text_has: str | None = None


@dataclass(frozen=True)
class Level:
    """A level of the site hierarchy, linked from divs of class ``container`` on its parent pages.

    If a page has no links to an ``optional`` level, the page itself is used for that level.
    """

    name: str
    container: str
    optional: bool = False

    @property
    def links(self) -> FieldRule:
        """The rule that extracts hrefs from the level's container, named after the container's class."""
        return FieldRule(
            self.container,
            Selector("a", inside=f"div.{self.container}", attribute="href"),
        )


@dataclass(frozen=True)
class PageKind:
    """A type of engine page, whose path starts with ``/section/`` and contains ``marker``."""

    name: str
    section: str
    fields: tuple[FieldRule, ...]
    values: tuple[ValueRule, ...]
    marker: str = ""

    @property
    def columns(self) -> list[str]:
        """The record columns populated from this page type."""
        return [rule.column for rule in self.values]

    @property
    def numbers(self) -> list[NumberRule]:
        """The parsing rules for this page type's numeric columns."""
        return [rule for rule in self.values if isinstance(rule, NumberRule)]

    def covers(self, url_col: str = "url") -> Column:
        """Return whether the URL in ``url_col`` matches this page type."""
        path = extract_path(url_col)
        return path.startswith(f"/{self.section}/") & path.contains(self.marker)


@dataclass(frozen=True)
class SiteCatalog:
    """The hierarchy below a site's index page, and the page types that describe an engine.

    The last level links to the first page type. Each subsequent type's path is derived from the
    previous path by replacing every occurrence of the previous section with its own.
    """

    index_path: str
    levels: tuple[Level, ...]
    kinds: tuple[PageKind, ...]

    @property
    def fields(self) -> list[FieldRule]:
        """The field rules of all page types."""
        return [rule for kind in self.kinds for rule in kind.fields]

    @property
    def link_fields(self) -> list[FieldRule]:
        """The link extraction rules, deduplicated because levels may share a container."""
        return list(dict.fromkeys(level.links for level in self.levels))

    @property
    def columns(self) -> list[str]:
        """The column names of a record."""
        return ["url", *(column for kind in self.kinds for column in kind.columns)]

    def page_urls(self, site: Column | str, path: Column | str) -> dict[str, Column]:
        """Return the URLs of an engine's pages, keyed by ``<kind>_url``. The site is never rewritten."""
        urls, section = {}, self.kinds[0].section
        for kind in self.kinds:
            if kind.section != section:
                path = F.replace(path, F.lit(section), F.lit(kind.section))
                section = kind.section
            urls[f"{kind.name}_url"] = F.concat(site, path)
        return urls


# Selectors, Polish labels and units for the car catalogues.
PARAMETER = Selector("span.dt-param-value", parent="div", label="div")
EDITABLE_PARAMETER = Selector(
    "span.dt-param-value", parent="div", after="span.dt-param-edit", label="div"
)
FUEL_FIGURE = Selector("div.satehr-small", parent="div.sateh-right", label="div")
BADGE = Selector("div.badge", parent="span", label="div")

SPEC_PAGE = PageKind(
    name="spec",
    section="dane-techniczne",
    marker="/silnik-",
    fields=(
        FieldRule("name", Selector("h1.site-title")),
        FieldRule("doors", EDITABLE_PARAMETER, label_has="Liczba drzwi"),
        FieldRule("seats", EDITABLE_PARAMETER, label_has="Liczba miejsc"),
        FieldRule("length", EDITABLE_PARAMETER, label_is="Długość"),
        FieldRule("width", EDITABLE_PARAMETER, label_is="Szerokość"),
        FieldRule("height", EDITABLE_PARAMETER, label_is="Wysokość"),
        FieldRule(
            "trunk", EDITABLE_PARAMETER, label_has="Minimalna pojemność bagażnika"
        ),
        FieldRule("years", EDITABLE_PARAMETER, label_is="Produkowany"),
        FieldRule("cc", EDITABLE_PARAMETER, label_is="Pojemność skokowa"),
        FieldRule("fuel", PARAMETER, label_is="Typ silnika"),
        FieldRule("hp", EDITABLE_PARAMETER, label_is="Moc silnika"),
        FieldRule("vmax", EDITABLE_PARAMETER, label_is="Prędkość maksymalna"),
        FieldRule(
            "acc", EDITABLE_PARAMETER, label_is="Przyspieszenie (od 0 do 100km/h)"
        ),
        FieldRule(
            "weight", EDITABLE_PARAMETER, label_has="Minimalna masa własna pojazdu"
        ),
    ),
    values=(
        TextRule("name", "name", delete="Dane techniczne"),
        NumberRule("doors", "doors"),
        NumberRule("seats", "seats"),
        NumberRule("length", "length", delete="mm"),
        NumberRule("width", "width", delete="mm"),
        NumberRule("height", "height", delete="mm"),
        NumberRule("trunk", "trunk", delete="l"),
        NumberRule("year_from", "years", word=1),
        NumberRule("year_to", "years", word=3, of_words=5),
        NumberRule("cc", "cc", delete="cm3"),
        TextRule("fuel", "fuel"),
        NumberRule("hp", "hp", word=0),
        NumberRule("vmax", "vmax", delete="km/h"),
        NumberRule("acc", "acc", delete="s", decimal=True),
        NumberRule("weight", "weight", delete="kg"),
    ),
)

FUEL_PAGE = PageKind(
    name="fuel",
    section="spalanie",
    fields=(
        FieldRule("fuel_reports_count", FUEL_FIGURE, label_has="Liczba raportów:"),
        FieldRule("fuel_avg", FUEL_FIGURE, label_has="Średnia z powyższych"),
    ),
    values=(
        NumberRule("fuel_reports_count", "fuel_reports_count"),
        NumberRule("fuel_avg", "fuel_avg", delete="-", decimal=True),
        NumberRule("lpg_fuel_avg", "fuel_avg", match=1, delete="-", decimal=True),
        NumberRule("lpg_reports_count", "fuel_reports_count", match=1),
    ),
)

RATING_PAGE = PageKind(
    name="rating",
    section="oceny",
    fields=(
        FieldRule("rating_count", Selector("h2"), text_has="ocen tego auta"),
        FieldRule("rating", BADGE, label_has="Średnia ocena"),
    ),
    values=(
        NumberRule("rating_count", "rating_count", word=1),
        NumberRule("rating", "rating", decimal=True),
    ),
)

CAR_CATALOG = SiteCatalog(
    index_path="/dane-techniczne/",
    levels=(
        Level("brand", "mark-list"),
        Level("model", "car-selector-box-row"),
        Level("generation", "car-selector-box-row", optional=True),
        Level("version", "car-selector-box-row", optional=True),
        Level("engine", "engine-box"),
    ),
    kinds=(SPEC_PAGE, FUEL_PAGE, RATING_PAGE),
)
