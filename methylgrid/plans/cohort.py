"""One imputation run over a cohort: inputs, settings and the shared intermediate tables.

A ``Cohort`` wires the steps together in their defined order:

    landed lines -> current call files -> parsed calls -> merged (or kept) strands
      -> coverage cap and filters -> observations
    catalogue -> grid (no sex chromosomes, optional blacklist) -> numbered sites
    observations + numbered sites -> nearest neighbours -> gate -> interpolation

Intermediate tables that several steps read are checkpointed once, which
also cuts their lineage.  All samples
travel together in one long table keyed by ``sample_id``.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from methylgrid import config
from methylgrid.operators import coverage, grid, interpolate, strands
from methylgrid.sources import catalogue as cat
from methylgrid.sources import landing, sinks


@dataclass(frozen=True)
class Settings:
    """Parameters of an imputation run."""

    folder: str = config.CALL_FOLDER
    pattern: str | None = None
    collapse: bool = True
    min_coverage: int = config.MIN_COVERAGE
    coverage_q: float | None = config.COVERAGE_QUANTILE
    max_distance: int = config.MAX_DISTANCE
    use_blacklist: bool = False
    skip_first_line: bool = True


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named Parquet table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


class Cohort:
    """Inputs and settings of one run, with its intermediate tables built on demand."""

    def __init__(
        self,
        spark: SparkSession,
        lines: DataFrame,
        catalogue: DataFrame,
        blacklist: DataFrame | None = None,
        settings: Settings = Settings(),
    ) -> None:
        self.spark = spark
        self.raw_lines = lines
        self.catalogue = catalogue
        self.blacklist = blacklist
        self.settings = settings
        self.derived: dict = {}

    @classmethod
    def from_tables(cls, spark: SparkSession, tables_dir: str, **settings) -> "Cohort":
        """Read ``bed_lines``, ``cpg_catalogue`` and (if used) ``site_blacklist`` as they are now."""
        s = Settings(**settings)
        lines = landing.read_lines(spark, table_path(tables_dir, "bed_lines"))
        catalogue = cat.read_catalogue(spark, table_path(tables_dir, "cpg_catalogue"))
        blacklist = (
            cat.read_blacklist(spark, table_path(tables_dir, "site_blacklist")) if s.use_blacklist else None
        )
        return cls(spark, lines, catalogue, blacklist, s)

    @classmethod
    def from_files(
        cls, spark: SparkSession, call_folder: str, catalogue_path: str, blacklist_path: str | None = None, **settings
    ) -> "Cohort":
        """Read a folder of ``.bed`` files and Parquet reference tables at any path; a blacklist given is used."""
        s = Settings(folder=sinks.full_path(spark, call_folder), use_blacklist=blacklist_path is not None, **settings)
        blacklist = cat.read_blacklist(spark, blacklist_path) if blacklist_path else None
        return cls(spark, landing.read_call_files(spark, s.folder), cat.read_catalogue(spark, catalogue_path), blacklist, s)

    def with_settings(self, **changes) -> "Cohort":
        """The same inputs under other settings."""
        return Cohort(self.spark, self.raw_lines, self.catalogue, self.blacklist, replace(self.settings, **changes))

    def with_lines(self, lines: DataFrame) -> "Cohort":
        """Other landed lines under the same settings and catalogue."""
        return Cohort(self.spark, lines, self.catalogue, self.blacklist, self.settings)

    def with_observed(self, observed: DataFrame) -> "Cohort":
        """The same samples on the same grid, with other observations."""
        other = self.with_settings()
        other.samples, other.indexed_grid, other.observed = self.samples, self.indexed_grid, observed
        return other

    def hiding(self, hidden: Column) -> "Cohort":
        """The same samples on the same grid, without the known observations that meet a condition on their site."""
        other = self.with_observed(self.observed.where(F.col("avg").isNull() | ~hidden))
        other.linked = grid.relinked_observations(self.linked.where(~hidden))
        return other

    # ---- calls -------------------------------------------------------------------------

    @cached_property
    def lines(self) -> DataFrame:
        """Landed rows of the selected call files (all deliveries)."""
        rows = landing.call_file_lines(self.raw_lines, self.settings.folder)
        if self.settings.pattern:
            landing.select_call_files(self.raw_lines, self.settings.pattern, self.settings.folder)
            exprs = [p for p in self.settings.pattern.split(",") if p]
            rows = rows.where(F.col("file_path").rlike("|".join(f"(?:{p})" for p in exprs)))
        return rows

    @cached_property
    def samples(self) -> DataFrame:
        """``sample_id`` of every selected call file, observed or not."""
        return landing.sample_ids(self.lines, self.settings.folder)

    @cached_property
    def parsed(self) -> DataFrame:
        """Every data line of the current deliveries, parsed and stored, so that the text is read and parsed once."""
        parsed = landing.parsed_lines(self.lines, self.settings.folder, self.settings.skip_first_line)
        return landing.stage_parsed(parsed, config.fresh_path(self.spark, "parsed-lines"))

    @cached_property
    def calls(self) -> DataFrame:
        """Parsed calls of the current deliveries."""
        return landing.calls_of(self.parsed, extra_keys=())

    @cached_property
    def sites(self) -> DataFrame:
        """Merged strands (or each strand alone), before any coverage filter."""
        if self.settings.collapse:
            return strands.collapse_strands(self.parsed.where(F.col("reason").isNull()))
        return config.store(strands.keep_strands(self.calls))

    @cached_property
    def caps(self) -> DataFrame | None:
        """Per-sample coverage cap, or None with the cut turned off."""
        if self.settings.coverage_q is None:
            return None
        return coverage.coverage_cap(self.sites, self.settings.coverage_q)

    @cached_property
    def observed(self) -> DataFrame:
        """Observations passing the coverage filters."""
        return coverage.filter_coverage(self.sites, self.caps, self.settings.min_coverage)

    # ---- grid --------------------------------------------------------------------------

    @cached_property
    def grid(self) -> DataFrame:
        """Sites to impute: the catalogue without sex chromosomes and blacklisted sites."""
        return cat.prepare_catalogue(self.catalogue, self.blacklist if self.settings.use_blacklist else None)

    @cached_property
    def indexed_grid(self) -> DataFrame:
        """The grid with site numbers ``0 .. N-1``."""
        return config.store(cat.index_sites(self.grid))

    @cached_property
    def n_sites(self) -> int:
        """Number of grid sites."""
        return self.indexed_grid.count()

    @cached_property
    def linked(self) -> DataFrame:
        """Known grid observations with their previous and next known site."""
        return grid.linked_observations(self.observed, self.indexed_grid)

    def neighbours(self, max_distance: int = 0, observed: DataFrame | None = None) -> DataFrame:
        """Grid rows with nearest observations; gated rows only when ``max_distance > 0``."""
        return grid.nearest_neighbours(
            self.observed if observed is None else observed,
            self.indexed_grid,
            self.samples,
            self.n_sites,
            max_distance,
            nullable_avg=not self.settings.collapse,
            linked=self.linked if observed is None else None,
        )

    @cached_property
    def all_neighbours(self) -> DataFrame:
        """Every grid row of every sample with its nearest observations."""
        return self.neighbours(0)

    def aligned(self) -> DataFrame:
        """Every sample on the grid: ``sample_id, chr, start, end, strand, avg``."""
        return grid.align_to_catalogue(self.all_neighbours)

    def fast_result(self, max_distance: int | None = None) -> DataFrame:
        """Distance-weighted interpolation result under the run's (or the given) distance limit."""
        d = self.settings.max_distance if max_distance is None else max_distance
        return interpolate.interpolate(self.neighbours(d), d)

    @cached_property
    def leave_one_out(self) -> DataFrame:
        """Every known grid site interpolated from its nearest other known sites."""
        return grid.leave_one_out(self.observed, self.indexed_grid, self.linked)
