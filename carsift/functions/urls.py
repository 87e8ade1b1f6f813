"""Column expressions for parsing catalogue URLs: ``scheme://host/section/brand/model/...``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from carsift.functions.sql import quoted


def extract_site(url_col: str = "url") -> Column:
    """Return the scheme and host: everything before the third slash, or the whole URL if it has fewer."""
    return F.substring_index(url_col, "/", 3)


def extract_path(url_col: str = "url") -> Column:
    """Return everything after the scheme and host; empty for a home page."""
    return F.expr(
        f"substring({quoted(url_col)}, length(substring_index({quoted(url_col)}, '/', 3)) + 1)"
    )


def extract_brand(url_col: str = "url") -> Column:
    """Return the URL's brand segment, or null if it is missing or empty."""
    return _url_segment(url_col, 5)


def extract_model(url_col: str = "url") -> Column:
    """Return the URL's model segment, or null if it is missing or empty."""
    return _url_segment(url_col, 6)


def resolve_link(url_col: str = "url", href: str = "href") -> Column:
    """Build a link's target URL by appending the href to the page's site, without normalisation."""
    return F.concat(extract_site(url_col), href)


def _url_segment(url_col: str, position: int) -> Column:
    return F.expr(f"nullif(split_part({quoted(url_col)}, '/', {position}), '')")
