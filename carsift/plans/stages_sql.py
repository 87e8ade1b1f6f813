"""DuckDB SQL equivalents of the reports in ``stages``."""

from carsift.plans.extract_sql import CATALOG_RECORDS
from carsift.plans.files_sql import GOOD_LINES
from carsift.plans.ranking_sql import report_sql

BEST_CARS = report_sql("FROM cars")
BEST_CARS_FROM_JSON = report_sql(GOOD_LINES)
SITE_TO_REPORT = report_sql(CATALOG_RECORDS)
