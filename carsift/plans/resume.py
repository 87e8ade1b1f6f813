"""Resumable extract stage, split into work units of one site and brand each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carsift.catalog import CAR_CATALOG
from carsift.functions.sql import exprs
from carsift.operators.extraction import ExtractionError
from carsift.operators.joins import join_lookup
from carsift.operators.ordering import add_row_number, repeat_rows
from carsift.operators.records import join_pages, with_page_urls
from carsift.operators.walk import walk_catalog
from carsift.plans.extract import parse_snapshot
from carsift.sources.folders import materialize, new_scratch_path
from carsift.sources.jsonl import read_jsonl_folders, write_jsonl
from carsift.sources.published import AppendTable, VersionedTable
from carsift.sources.tables import load, fingerprint_snapshot

UNIT = ("site", "brand_path")


class ResumableExtract:
    """An extraction job that checkpoints its progress in ``location``.

    The first run parses the HTML once and stores a plan that assigns the work units and their engine
    records round-robin to ``waves`` batches. Each wave reads only its part of the plan and writes JSON
    Lines tagged with the work unit. Its files are committed atomically, after which its units are
    marked as finished. A run is rejected if its snapshot differs from the one used to build the plan.
    """

    def __init__(self, spark: SparkSession, location: str, waves: int = 8):
        self._spark = spark
        self._waves = waves
        self._plan = VersionedTable(spark, f"{location}/plan")
        self._snapshot = VersionedTable(spark, f"{location}/snapshot")
        self._lines = AppendTable(spark, f"{location}/records")
        self._ledger = AppendTable(spark, f"{location}/finished_units")

    def run(self, pages: DataFrame, max_waves: int | None = None) -> bool:
        """Process up to ``max_waves`` pending waves and return whether all waves are finished."""
        self._require_same_snapshot(fingerprint_snapshot(pages))
        plan = (
            self._plan.read()
            if self._plan.current_folder()
            else self._plan.publish(self._make_plan(pages))
        )
        last_wave = plan.agg(F.max("wave")).first()[0]
        finished_waves = self._ledger.finished()
        pending_waves = [
            wave for wave in range((last_wave or 0) + 1) if wave not in finished_waves
        ]
        for wave in pending_waves[:max_waves]:
            self._run_wave(wave, plan.filter(f"wave = {wave}"))
        return max_waves is None or len(pending_waves) <= max_waves

    def records(self) -> DataFrame:
        """Return the records from all committed waves, including their work unit columns."""
        return read_jsonl_folders(
            self._spark, list(self._lines.finished().values()), extra_keys=UNIT
        )

    def finished_units(self) -> DataFrame:
        """Return the finished work units with their wave and record count."""
        return self._ledger.read()

    def _require_same_snapshot(self, fingerprint: str) -> None:
        if not self._plan.current_folder():
            self._snapshot.publish(
                self._spark.range(1).select(F.lit(fingerprint).alias("identity"))
            )
        elif self._snapshot.read().first().identity != fingerprint:
            raise ExtractionError(
                f"{self._plan.location} was made for another snapshot; use a new work folder."
            )

    def _make_plan(self, pages: DataFrame) -> DataFrame:
        parsed_pages = parse_snapshot(pages)
        reachable_engines = walk_catalog(
            parsed_pages.filter("is_listing"), trace=["brand"]
        )["engine"]
        engines = materialize(
            reachable_engines.select(*UNIT, "path", "routes"), "engines"
        )
        work_units = add_row_number(engines.select(*UNIT).distinct(), UNIT)
        wave_assignments = materialize(
            work_units.selectExpr(*UNIT, f"INT((no - 1) % {self._waves}) AS wave"),
            "waves",
        )
        records = join_pages(
            with_page_urls(join_lookup(engines, wave_assignments, UNIT)), parsed_pages
        )
        # Sort by wave to enable data skipping when a single wave is read.
        return records.select(
            *CAR_CATALOG.columns, *UNIT, "routes", "wave"
        ).sortWithinPartitions("wave")

    def _run_wave(self, wave: int, engines: DataFrame) -> None:
        if not self._lines.folder_of(wave):
            write_jsonl(
                repeat_rows(engines.drop("wave"), "routes"),
                self._lines.new_folder(wave),
            )
        self._ledger.append(
            engines.groupBy(*UNIT, "wave").agg(F.expr("sum(routes) AS records")), wave
        )


def count_by_unit(records: DataFrame) -> DataFrame:
    """Count records, distinct URLs, and non-null ratings and fuel averages per work unit."""
    return records.groupBy(*UNIT).agg(
        *exprs(
            "count(*) AS records",
            "count(DISTINCT url) AS urls",
            "count(rating) AS with_rating",
            "count(fuel_avg) AS with_fuel_avg",
        )
    )


def catalog_extract_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract half of the brands, resume in a second run, and summarize the output per work unit."""
    pages = load(spark, data_dir, "site_pages", spread=True)
    location = new_scratch_path(spark, "resume")
    ResumableExtract(spark, location, waves=2).run(pages, max_waves=1)
    resumed_extract = ResumableExtract(spark, location)
    resumed_extract.run(pages)
    return count_by_unit(resumed_extract.records())
