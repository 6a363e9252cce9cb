"""Placing samples on the catalogue grid and finding each site's nearest observations.

The grid is every sample times every catalogue site.  It is never formed as a
product.  Sites are numbered ``0 .. N-1`` in ``(chr, start)`` order
(``index_sites``); a sample's observed sites are joined to their numbers, and
consecutive observations of a sample are linked with a bucketed previous/next
search (``with_previous_next``).  The sites a sample did not observe are then
exactly the numbers strictly between two consecutive observations (or before
the first, after the last, or all of them for a sample with none).  Those
number ranges are joined to blocks of packed sites and cut out of them, so every
grid row is produced once, carrying its nearest observations on both sides.
A neighbour on another chromosome does not count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from methylgrid.functions.ordered import with_previous_next

# Sites packed into one row; a longer range has a part for each block it touches.
BLOCK_SITES = 1024

NEIGHBOUR_COLUMNS = [
    "sample_id",
    "chr",
    "start",
    "end",
    "strand",
    "avg",
    "b_dist",
    "f_dist",
    "b_meth",
    "f_meth",
]


def observed_on_grid(observed: DataFrame, indexed_grid: DataFrame) -> DataFrame:
    """Observations at grid sites, with the site's ``end`` and ``site_idx``.

    Observations off the grid (other positions, sex chromosomes, blacklisted
    sites) are dropped here and never act as neighbours.
    """
    return observed.join(indexed_grid, ["chr", "start"]).select(
        "sample_id", "chr", "start", "end", "site_idx", "strand", "avg"
    )


def link_observations(known: DataFrame) -> DataFrame:
    """Add ``prev`` and ``next``: the sample's neighbouring known sites in grid order.

    Each is a struct ``key`` (site number), ``chr``, ``start``, ``avg``; null
    when there is none.
    """
    return with_previous_next(known, ["sample_id"], "site_idx", ["chr", "start", "avg"])


def _same_chr(neighbour: str, chr_col: Column) -> Column:
    return F.col(neighbour).isNotNull() & (F.col(f"{neighbour}.chr") == chr_col)


def sites_in_ranges(ranges: DataFrame, indexed_grid: DataFrame) -> DataFrame:
    """One row per site in ``[lo, hi]`` of each range, with the site's columns and the range's others.

    The grid is packed into blocks of consecutive sites, so what is shuffled
    is one row per range and block, not one per site; each range's sites are
    then cut out of its blocks.
    """
    site = F.struct("site_idx", *(name for name in indexed_grid.columns if name != "site_idx"))
    block = F.floor(F.col("site_idx") / BLOCK_SITES).alias("_block")
    packed = indexed_grid.groupBy(block).agg(F.array_sort(F.collect_list(site)).alias("_sites"))
    touched = F.explode(F.sequence(F.floor(F.col("lo") / BLOCK_SITES), F.floor(F.col("hi") / BLOCK_SITES)))
    parts = ranges.withColumn("_block", touched)
    first = F.greatest(F.col("lo") - F.col("_block") * BLOCK_SITES, F.lit(0))
    last = F.least(F.col("hi") - F.col("_block") * BLOCK_SITES, F.lit(BLOCK_SITES - 1))
    cut = F.slice("_sites", (first + 1).cast("int"), (last - first + 1).cast("int"))
    others = [name for name in ranges.columns if name not in ("lo", "hi")]
    return parts.join(packed, "_block").select(*others, F.inline(cut))


def missing_ranges(
    linked: DataFrame,
    samples: DataFrame,
    n_sites: int,
    max_distance: int = 0,
) -> DataFrame:
    """Ranges of site numbers a sample left unobserved, with the observations around them.

    Columns ``sample_id, lo, hi, b, f`` where ``b`` and ``f`` are the
    observations before and after the range (``chr, start, avg``; null at the
    ends).  With ``max_distance > 0`` only ranges that can hold a site within
    that distance of both neighbours are produced.
    """
    me = F.struct(F.col("chr"), F.col("start"), F.col("avg"))
    nxt = F.struct(F.col("next.chr").alias("chr"), F.col("next.start").alias("start"), F.col("next.avg").alias("avg"))
    after = linked.select(
        "sample_id",
        (F.col("site_idx") + 1).alias("lo"),
        F.coalesce(F.col("next.key") - 1, F.lit(n_sites - 1)).alias("hi"),
        me.alias("b"),
        F.when(F.col("next").isNotNull(), nxt).alias("f"),
    )
    if max_distance > 0:
        return after.where(
            F.col("f").isNotNull()
            & (F.col("f.chr") == F.col("b.chr"))
            & (F.col("f.start") - F.col("b.start") <= 2 * max_distance)
            & (F.col("hi") >= F.col("lo"))
        )
    null_obs = F.lit(None).cast("struct<chr:string,start:bigint,avg:double>")
    before = linked.where(F.col("prev").isNull()).select(
        "sample_id",
        F.lit(0).cast("long").alias("lo"),
        (F.col("site_idx") - 1).alias("hi"),
        null_obs.alias("b"),
        me.alias("f"),
    )
    seen = linked.select("sample_id").distinct()
    empty = samples.join(seen, "sample_id", "left_anti").select(
        "sample_id",
        F.lit(0).cast("long").alias("lo"),
        F.lit(n_sites - 1).cast("long").alias("hi"),
        null_obs.alias("b"),
        null_obs.alias("f"),
    )
    return after.unionByName(before).unionByName(empty).where(F.col("hi") >= F.col("lo"))


def linked_observations(observed: DataFrame, indexed_grid: DataFrame) -> DataFrame:
    """Known observations on the grid with ``prev``/``next``."""
    return link_observations(observed_on_grid(observed, indexed_grid).where(F.col("avg").isNotNull()))


def relinked_observations(linked: DataFrame) -> DataFrame:
    """Some of the linked observations, with those among them as ``prev``/``next``."""
    return link_observations(linked.drop("prev", "next"))


def nearest_neighbours(
    observed: DataFrame,
    indexed_grid: DataFrame,
    samples: DataFrame,
    n_sites: int,
    max_distance: int = 0,
    nullable_avg: bool = False,
    linked: DataFrame | None = None,
) -> DataFrame:
    """Every grid row of every sample with its nearest observations on both sides.

    Columns ``sample_id, chr, start, end, strand, avg, b_dist, f_dist, b_meth,
    f_meth``.  An observed row is its own neighbour (distances 0).  With
    ``max_distance > 0`` only missing rows within that distance of a neighbour
    on both sides are produced (observed rows always are).  With
    ``nullable_avg`` (strands kept apart, where a call may lack a percentage)
    an observation with a null ``avg`` is a missing row that keeps its strand.
    """
    on_grid = observed_on_grid(observed, indexed_grid)
    if linked is None:
        linked = linked_observations(observed, indexed_grid)

    observed_rows = linked.select(
        "sample_id",
        "chr",
        "start",
        "end",
        "strand",
        "avg",
        F.lit(0).cast("long").alias("b_dist"),
        F.lit(0).cast("long").alias("f_dist"),
        F.col("avg").alias("b_meth"),
        F.col("avg").alias("f_meth"),
    )

    ranges = missing_ranges(linked, samples, n_sites, max_distance)
    holes = sites_in_ranges(ranges, indexed_grid)
    if nullable_avg:
        unknown = on_grid.where(F.col("avg").isNull()).select("sample_id", "site_idx", "strand")
        holes = holes.join(unknown, ["sample_id", "site_idx"], "left")
    else:
        holes = holes.withColumn("strand", F.lit(None).cast("string"))
    has_b = _same_chr("b", F.col("chr"))
    has_f = _same_chr("f", F.col("chr"))
    missing_rows = holes.select(
        "sample_id",
        "chr",
        "start",
        "end",
        "strand",
        F.lit(None).cast("double").alias("avg"),
        F.when(has_b, F.col("start") - F.col("b.start")).alias("b_dist"),
        F.when(has_f, F.col("f.start") - F.col("start")).alias("f_dist"),
        F.when(has_b, F.col("b.avg")).alias("b_meth"),
        F.when(has_f, F.col("f.avg")).alias("f_meth"),
    )
    if max_distance > 0:
        missing_rows = missing_rows.where(
            (F.col("b_dist") <= max_distance) & (F.col("f_dist") <= max_distance)
        )
    return observed_rows.unionByName(missing_rows)


def align_to_catalogue(neighbours: DataFrame) -> DataFrame:
    """The grid rows alone: ``sample_id, chr, start, end, strand, avg``."""
    return neighbours.select("sample_id", "chr", "start", "end", "strand", "avg")


def leave_one_out(observed: DataFrame, indexed_grid: DataFrame, linked: DataFrame | None = None) -> DataFrame:
    """Interpolate every known grid site from its nearest other known sites.

    Columns ``sample_id, chr, start, avg, b_dist, f_dist, b_meth, f_meth,
    fast_res, error``; a missing neighbour (chromosome ends) leaves the
    dependent columns null.
    """
    if linked is None:
        linked = linked_observations(observed, indexed_grid)
    has_b = _same_chr("prev", F.col("chr"))
    has_f = _same_chr("next", F.col("chr"))
    d = linked.select(
        "sample_id",
        "chr",
        "start",
        "avg",
        F.when(has_b, F.col("start") - F.col("prev.start")).alias("b_dist"),
        F.when(has_f, F.col("next.start") - F.col("start")).alias("f_dist"),
        F.when(has_b, F.col("prev.avg")).alias("b_meth"),
        F.when(has_f, F.col("next.avg")).alias("f_meth"),
    )
    fast = interpolation_formula()
    return d.withColumn("fast_res", fast).withColumn("error", F.abs(F.col("fast_res") - F.col("avg")))


def interpolation_formula() -> Column:
    """``(b_meth * f_dist + f_meth * b_dist) / (f_dist + b_dist)``; null if undefined."""
    return F.try_divide(
        F.col("b_meth") * F.col("f_dist") + F.col("f_meth") * F.col("b_dist"),
        F.col("f_dist") + F.col("b_dist"),
    )


def missing_runs(
    observed: DataFrame,
    indexed_grid: DataFrame,
    samples: DataFrame,
    n_sites: int,
    min_sites: int = 5,
    linked: DataFrame | None = None,
) -> DataFrame:
    """Maximal stretches of consecutive grid sites a sample left unobserved, per chromosome.

    A stretch is a range of site numbers between two observations, cut at
    chromosome boundaries.  Returns ``sample_id, chr, first_start,
    last_start, n_sites, span`` for stretches of at least ``min_sites``.
    """
    if linked is None:
        linked = linked_observations(observed, indexed_grid)
    ranges = missing_ranges(linked, samples, n_sites, 0)
    sites = sites_in_ranges(ranges.select("sample_id", "lo", "hi", F.col("lo").alias("_run")), indexed_grid)
    runs = sites.groupBy("sample_id", "_run", "chr").agg(
        F.min("start").alias("first_start"),
        F.max("start").alias("last_start"),
        F.count(F.lit(1)).alias("n_sites"),
    )
    return runs.where(F.col("n_sites") >= min_sites).select(
        "sample_id",
        "chr",
        "first_start",
        "last_start",
        "n_sites",
        (F.col("last_start") - F.col("first_start")).alias("span"),
    )


def site_gaps(indexed_grid: DataFrame) -> DataFrame:
    """``chr, start, gap``: distance from each grid site to the previous site of its chromosome.

    The previous site is the one numbered one lower, found by an equi-join on
    the site number, so no chromosome is ordered in a single task.
    """
    prev = indexed_grid.select(
        (F.col("site_idx") + 1).alias("site_idx"), F.col("chr").alias("_pchr"), F.col("start").alias("_pstart")
    )
    joined = indexed_grid.join(prev, "site_idx")
    return joined.where(F.col("chr") == F.col("_pchr")).select(
        "chr", "start", (F.col("start") - F.col("_pstart")).alias("gap")
    )
