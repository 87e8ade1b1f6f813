"""DuckDB reference SQL for ``resume``, computed as a single uninterrupted run."""

from carsift.plans.extract_sql import ROUTE_RECORDS

CATALOG_EXTRACT_RESUME = f"""
    SELECT site, brand_path, count(*) AS records, count(DISTINCT url) AS urls,
        count(rating) AS with_rating, count(fuel_avg) AS with_fuel_avg
    FROM ({ROUTE_RECORDS}) GROUP BY ALL"""
