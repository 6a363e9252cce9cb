"""End-to-end interpolation runs and the reports built on their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from methylgrid import config
from methylgrid.operators import grid, interpolate, similarity
from methylgrid.plans.cohort import Cohort
from methylgrid.plans.ingest import store_quarantine
from methylgrid.sources import landing, sinks

# Distance limits compared by the sweep.
SWEEP_DISTANCES = (250, 500, 1000, 2000, 5000)


def write_results(run: Cohort, result: DataFrame, output_dir: str | None, kind: str) -> DataFrame:
    """Write one file per sample and the unreadable lines beside them; return the checkpointed rows."""
    result = config.store(result)
    folder = output_dir or config.fresh_path(run.spark, kind)
    samples = [r.sample_id for r in run.samples.collect()]
    if not samples:
        raise ValueError(f"no call file found in {run.settings.folder}")
    sinks.write_sample_files(result, folder, samples)
    store_quarantine(landing.rejects_of(run.parsed), run.samples, f"{folder}/_quarantine")
    return result


def impute_cohort(
    spark: SparkSession,
    tables_dir: str,
    output_dir: str | None = None,
    write_files: bool = True,
    **settings,
) -> DataFrame:
    """Read call files, filter, align to the catalogue and fill gaps by interpolation.

    ``settings`` are those of ``Settings`` (pattern, collapse, min_coverage,
    coverage_q, max_distance, use_blacklist).  Writes
    ``imputed_<sample>.bed`` per sample unless ``write_files`` is false.
    """
    run = Cohort.from_tables(spark, tables_dir, **settings)
    if not write_files:
        return run.fast_result()
    return write_results(run, run.fast_result(), output_dir, "fast-results")


def impute_call_folder(
    spark: SparkSession,
    call_folder: str,
    catalogue_path: str,
    output_dir: str,
    blacklist_path: str | None = None,
    **settings,
) -> DataFrame:
    """Impute the ``.bed`` files of a folder, with reference tables and results at any path.

    ``skip_first_line=False`` takes each file's first line for data; a header
    then ends in the quarantine table.
    """
    run = Cohort.from_files(spark, call_folder, catalogue_path, blacklist_path, **settings)
    return write_results(run, run.fast_result(), output_dir, "folder-results")


def impute_cohort_fast(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Default run: merged strands, coverage filters, no blacklist, distance limit 1000."""
    return impute_cohort(spark, tables_dir, output_dir)


def impute_cohort_fast_blacklisted(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Default run on the grid without blacklisted sites, which are then never neighbours."""
    return impute_cohort(spark, tables_dir, output_dir, use_blacklist=True)


def impute_cohort_fast_ungated(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Interpolation with the distance limit off: every grid site of every sample is kept."""
    return impute_cohort(spark, tables_dir, output_dir, max_distance=0)


def impute_cohort_fast_low_coverage(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Default run that accepts sites from a coverage of 5, for shallowly sequenced cohorts."""
    return impute_cohort(spark, tables_dir, output_dir, min_coverage=5)


def impute_cohort_fast_selected(
    spark: SparkSession, tables_dir: str, output_dir: str | None = None, pattern: str = r"LAB1,rep\d"
) -> DataFrame:
    """Default run over the call files whose path matches any of the comma-separated expressions."""
    return impute_cohort(spark, tables_dir, output_dir, pattern=pattern)


def impute_cohort_fast_unmerged(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Interpolation with strand merging off: each call stands for itself."""
    return impute_cohort(spark, tables_dir, output_dir, collapse=False)


def interpolate_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled sites of the default run with the neighbours behind each value."""
    run = Cohort.from_tables(spark, tables_dir)
    d = run.settings.max_distance
    return interpolate.interpolation_audit(run.neighbours(d), d)


def _missing_counts(run: Cohort, limits: tuple[int, ...]) -> DataFrame:
    """Per sample: missing grid rows, those lacking a neighbour, and those fillable at each limit."""
    missing = run.all_neighbours.where(F.col("avg").isNull())
    both = F.col("b_dist").isNotNull() & F.col("f_dist").isNotNull()
    aggs = [
        F.count(F.lit(1)).alias("n_missing"),
        F.sum((~both).cast("long")).alias("n_no_neighbour"),
    ]
    for d in limits:
        fill = both & (F.col("b_dist") <= d) & (F.col("f_dist") <= d)
        aggs.append(F.sum(fill.cast("long")).alias(f"fill_{d}"))
    counts = missing.groupBy("sample_id").agg(*aggs)
    return run.samples.join(counts, "sample_id", "left").fillna(0)


def gate_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: missing sites, how many the limit fills, and why the rest stay empty."""
    run = Cohort.from_tables(spark, tables_dir)
    d = run.settings.max_distance
    c = _missing_counts(run, (d,))
    return c.select(
        "sample_id",
        F.col("n_missing").cast("long"),
        F.col(f"fill_{d}").cast("long").alias("n_filled"),
        F.col("n_no_neighbour").cast("long"),
        (F.col("n_missing") - F.col(f"fill_{d}") - F.col("n_no_neighbour")).cast("long").alias("n_too_far"),
    )


def export_sample_beds(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the default run as one file per sample and report what each file holds."""
    run = Cohort.from_tables(spark, tables_dir)
    result = write_results(run, run.fast_result(), output_dir, "exports")
    return sinks.file_report(result, run.samples)


def distance_limit_sweep(
    spark: SparkSession, tables_dir: str, limits: tuple[int, ...] = SWEEP_DISTANCES
) -> DataFrame:
    """Fillable share and leave-one-out error for several distance limits.

    Missing grid rows and leave-one-out rows are stacked into one table and
    summarised in a single aggregation, one conditional sum per limit.
    """
    run = Cohort.from_tables(spark, tables_dir)
    missing = run.all_neighbours.where(F.col("avg").isNull()).select(
        F.lit(True).alias("_missing"), "b_dist", "f_dist", F.lit(None).cast("double").alias("error")
    )
    loo = run.leave_one_out.where(F.col("error").isNotNull()).select(
        F.lit(False).alias("_missing"), "b_dist", "f_dist", "error"
    )
    rows = missing.unionByName(loo)
    is_missing = F.col("_missing")
    aggs = [F.sum(is_missing.cast("long")).alias("n_missing")]
    for d in limits:
        near = F.col("b_dist").isNotNull() & F.col("f_dist").isNotNull() & (F.col("b_dist") <= d) & (F.col("f_dist") <= d)
        aggs += [
            F.sum((is_missing & near).cast("long")).alias(f"fill_{d}"),
            F.sum((~is_missing & near).cast("long")).alias(f"loo_{d}"),
            F.sum(F.when(~is_missing & near, F.col("error"))).alias(f"err_{d}"),
        ]
    totals = rows.agg(*aggs)
    per_limit = [
        F.struct(
            F.lit(d).cast("long").alias("max_distance"),
            F.coalesce(F.col("n_missing"), F.lit(0)).cast("long").alias("n_missing"),
            F.coalesce(F.col(f"fill_{d}"), F.lit(0)).cast("long").alias("n_fillable"),
            F.try_divide(F.col(f"fill_{d}").cast("double"), F.col("n_missing").cast("double")).alias("fill_share"),
            F.coalesce(F.col(f"loo_{d}"), F.lit(0)).cast("long").alias("loo_sites"),
            F.try_divide(F.col(f"err_{d}"), F.col(f"loo_{d}").cast("double")).alias("loo_mae"),
        )
        for d in limits
    ]
    return totals.select(F.explode(F.array(*per_limit)).alias("r")).select("r.*")


def imputation_yield(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample: grid size and how much of it the default run covers by observation and interpolation."""
    run = Cohort.from_tables(spark, tables_dir)
    n_grid = run.n_sites
    res = run.fast_result()
    counts = res.groupBy("sample_id").agg(
        F.sum((F.col("sample") != interpolate.IMPUTED).cast("long")).alias("n_observed"),
        F.sum((F.col("sample") == interpolate.IMPUTED).cast("long")).alias("n_imputed"),
    )
    out = run.samples.join(counts, "sample_id", "left").fillna(0)
    return out.select(
        "sample_id",
        F.lit(n_grid).cast("long").alias("n_grid"),
        F.col("n_observed").cast("long"),
        F.col("n_imputed").cast("long"),
        (F.lit(n_grid) - F.col("n_observed") - F.col("n_imputed")).cast("long").alias("n_dropped"),
        ((F.col("n_observed") + F.col("n_imputed")) / F.lit(n_grid)).alias("coverage_share"),
    )


def _site_completeness(run: Cohort) -> DataFrame:
    n_samples = run.samples.count()
    # Where a sample has several observations at one site, they follow each other; the first one counts.
    first = F.col("prev").isNull() | (F.col("prev.key") != F.col("site_idx"))
    observed = run.linked.where(first).select("chr", "start", F.lit(1).alias("_seen"))
    filled = run.neighbours(run.settings.max_distance).where(F.col("avg").isNull()).select("chr", "start", F.lit(0).alias("_seen"))
    # Both hold a sample once per site, so counting rows counts samples.
    counts = observed.unionByName(filled).groupBy("chr", "start").agg(F.sum("_seen").alias("n_observed"), F.count("*").alias("n_valued"))
    out = run.grid.select("chr", "start").join(counts, ["chr", "start"], "left")
    return out.select(
        "chr",
        "start",
        F.lit(n_samples).cast("long").alias("n_samples"),
        F.coalesce("n_observed", F.lit(0)).cast("long").alias("n_observed"),
        F.coalesce("n_valued", F.lit(0)).cast("long").alias("n_valued"),
    )


def site_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per grid site: samples, samples observing it, and samples with a value after interpolation."""
    return _site_completeness(Cohort.from_tables(spark, tables_dir))


def completeness_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid sites by the number of samples that observed them, before and after interpolation."""
    run = Cohort.from_tables(spark, tables_dir)
    sites = config.store(_site_completeness(run))
    n_samples = run.samples.count()
    ks = spark.range(0, n_samples + 1).select(F.col("id").alias("k"))
    obs = sites.groupBy(F.col("n_observed").alias("k")).agg(F.count(F.lit(1)).alias("sites_observed"))
    val = sites.groupBy(F.col("n_valued").alias("k")).agg(F.count(F.lit(1)).alias("sites_valued"))
    out = ks.join(obs, "k", "left").join(val, "k", "left")
    return out.select(
        "k",
        F.coalesce("sites_observed", F.lit(0)).cast("long").alias("sites_observed"),
        F.coalesce("sites_valued", F.lit(0)).cast("long").alias("sites_valued"),
    )


def _site_summary(run: Cohort) -> DataFrame:
    valued = run.fast_result().where(F.col("avg").isNotNull())
    return valued.groupBy("chr", "start").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.sum((F.col("sample") == interpolate.IMPUTED).cast("long")).alias("n_imputed"),
        F.avg("avg").alias("mean_avg"),
        F.min("avg").alias("min_avg"),
        F.max("avg").alias("max_avg"),
        F.stddev_samp("avg").alias("sd_avg"),
    )


def site_cohort_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort statistics of methylation per grid site after interpolation."""
    return _site_summary(Cohort.from_tables(spark, tables_dir))


def top_variable_sites(spark: SparkSession, tables_dir: str, top: int = 100) -> DataFrame:
    """The ``top`` grid sites whose methylation varies most across the cohort."""
    summary = _site_summary(Cohort.from_tables(spark, tables_dir)).where(F.col("n_values") >= 2)
    order = [F.col("sd_avg").desc(), F.col("chr").asc(), F.col("start").asc()]
    best = summary.orderBy(*order).limit(top)
    ranked = F.row_number().over(Window.orderBy(*order)).cast("int")
    return best.select(ranked.alias("rank"), "chr", "start", "n_values", "sd_avg")


def methylation_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample, observed and interpolated values in ten bins of width 10."""
    valued = Cohort.from_tables(spark, tables_dir).fast_result().where(F.col("avg").isNotNull())
    b = F.least(F.floor(F.col("avg") / 10), F.lit(9)).cast("int")
    return valued.groupBy("sample_id", b.alias("bin")).agg(
        F.sum((F.col("sample") != interpolate.IMPUTED).cast("long")).alias("n_observed"),
        F.sum((F.col("sample") == interpolate.IMPUTED).cast("long")).alias("n_imputed"),
    )


def global_methylation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per sample and chromosome kind: mean methylation of observed and of all valued sites."""
    valued = Cohort.from_tables(spark, tables_dir).fast_result().where(F.col("avg").isNotNull())
    autosomes = [str(i) for i in range(1, 23)]
    kind = F.when(F.col("chr") == "MT", "MT").when(F.col("chr").isin(*autosomes), "autosome").otherwise("other")
    observed = F.col("sample") != interpolate.IMPUTED
    return valued.groupBy("sample_id", kind.alias("kind")).agg(
        F.sum(observed.cast("long")).alias("n_observed"),
        F.avg(F.when(observed, F.col("avg"))).alias("mean_observed"),
        F.count(F.lit(1)).alias("n_all"),
        F.avg("avg").alias("mean_all"),
    )


def hide_sites(run: Cohort, every: int) -> tuple[DataFrame, Cohort]:
    """Observed grid sites whose start is a multiple of ``every``, with ``true_avg``, and the run without them."""
    hidden = F.col("start") % every == 0
    held = run.linked.where(hidden).select("sample_id", "chr", "start", F.col("avg").alias("true_avg"))
    return held, run.hiding(hidden)


def masked_holdout_evaluation(spark: SparkSession, tables_dir: str, every: int = 20) -> DataFrame:
    """Hide observed grid sites whose start is a multiple of ``every``, interpolate them, score the error."""
    run = Cohort.from_tables(spark, tables_dir)
    held, masked = hide_sites(run, every)
    d = run.settings.max_distance
    filled = masked.fast_result(d).where((F.col("sample") == interpolate.IMPUTED) & (F.col("start") % every == 0))
    scored = held.join(filled.select("sample_id", "chr", "start", "avg"), ["sample_id", "chr", "start"], "left")
    err = F.col("avg") - F.col("true_avg")
    return scored.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("n_held"),
        F.count("avg").alias("n_filled"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
    )


def cohort_site_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default run's result with one row per grid site: a map from sample to value.

    A map holds any number of samples, where one column each would not plan.
    """
    result = Cohort.from_tables(spark, tables_dir).fast_result()
    values = F.map_from_entries(F.array_sort(F.collect_list(F.struct("sample_id", "avg"))))
    return result.groupBy("chr", "start").agg(values.alias("avg_by_sample"))


def sample_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairwise correlation of samples over sites both observed, to catch swapped samples."""
    run = Cohort.from_tables(spark, tables_dir)
    known = grid.observed_on_grid(run.observed, run.indexed_grid).where(F.col("avg").isNotNull())
    names = [r.sample_id for r in run.samples.collect()]
    return similarity.sample_correlation(known, names)
