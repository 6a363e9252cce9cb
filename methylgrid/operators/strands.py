"""Merging or keeping the two strands of a CpG site."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from methylgrid.config import store

SITE_COLUMNS = ["sample_id", "chr", "start", "strand", "total_coverage", "avg"]

# A site's ``+`` call does not end where the site's own ``-`` call starts.
_ENDS_ELSEWHERE = "p_end <> start + 1"


def collapse_strands(calls: DataFrame) -> DataFrame:
    """Merge each sample's ``+`` and ``-`` calls of one CpG site.

    A ``+`` call pairs with the ``-`` call whose start equals its end, and
    unpaired calls stay alone.  The merged
    start is the smaller start, or ``start - 1`` for a lone ``-`` call; strand
    is ``+/-``, ``+`` or ``-``; ``total_coverage`` sums the coverages and
    ``avg`` is the coverage-weighted mean percentage, an absent call or a
    null percentage counting as 0.  Sites with no coverage are dropped.  Other
    strand values take no part.

    ``calls`` may repeat ``(sample_id, chr, start, strand)``; the greatest
    ``line_no`` counts.  One aggregation settles repeats and brings the two
    calls of a site together, as a ``+`` call nearly always ends one base after
    its start.  Its result is stored.
    """
    first_base = F.when(F.col("strand") == "+", F.col("start")).otherwise(F.col("start") - 1)
    last = lambda name, strand: F.max_by(name, F.when(F.col("strand") == strand, F.col("line_no")))
    sites = store(
        calls.where(F.col("strand").isin("+", "-"))
        .groupBy("sample_id", "chr", first_base.alias("start"))
        .agg(
            last("end", "+").alias("p_end"),
            last("coverage", "+").alias("p_cov"),
            last("percent", "+").alias("p_pct"),
            last("coverage", "-").alias("m_cov"),
            last("percent", "-").alias("m_pct"),
        )
    )
    if sites.where(_ENDS_ELSEWHERE).isEmpty():
        return _merged(sites)
    return store(_merged(_paired_by_end(sites)))


def _paired_by_end(sites: DataFrame) -> DataFrame:
    """The same calls, with each ``+`` call that ends elsewhere beside the ``-`` call that starts there."""
    keys = ["sample_id", "chr", "start"]
    far = sites.where(_ENDS_ELSEWHERE).select(
        "sample_id", "chr", (F.col("p_end") - 1).alias("start"), F.col("start").alias("_from"), "p_end", "p_cov", "p_pct"
    )
    minus = sites.where("m_cov is not null").select(*keys, "m_cov", "m_pct")
    # A pair starts at its smaller start; the ``-`` call's is one more than the site's.
    start = F.when(F.col("m_cov").isNotNull(), F.least("_from", F.col("start") + 1)).otherwise(F.col("_from"))
    moved = far.join(minus, keys, "left").withColumn("start", start).select(*sites.columns)
    near = sites.where("p_end = start + 1")
    alone = minus.join(near.unionByName(far.select(*keys), allowMissingColumns=True), keys, "left_anti")
    return near.unionByName(moved).unionByName(alone, allowMissingColumns=True)


def _merged(sites: DataFrame) -> DataFrame:
    """Sites with one value from their ``+`` call (``p_``), their ``-`` call (``m_``) or both."""
    total = F.coalesce("p_cov", F.lit(0)) + F.coalesce("m_cov", F.lit(0))
    share = lambda side: F.coalesce(f"{side}_cov", F.lit(0)) * F.coalesce(f"{side}_pct", F.lit(0.0))
    called = lambda side, strand: F.when(F.col(f"{side}_cov").isNotNull(), strand)
    return sites.select(
        "sample_id",
        "chr",
        "start",
        F.concat_ws("/", called("p", "+"), called("m", "-")).alias("strand"),
        total.cast("long").alias("total_coverage"),
        F.try_divide(share("p") + share("m"), total).alias("avg"),
    ).where(F.col("total_coverage") > 0)


def keep_strands(calls: DataFrame) -> DataFrame:
    """Each call as its own site: ``total_coverage`` is its coverage, ``avg`` its percentage."""
    return calls.select(
        "sample_id",
        "chr",
        "start",
        "strand",
        F.col("coverage").alias("total_coverage"),
        F.col("percent").alias("avg"),
    )
