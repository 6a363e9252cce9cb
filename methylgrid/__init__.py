"""Cohort-scale imputation of missing DNA methylation values on Apache Spark.

The package turns raw bedMethyl-style call files into per-sample methylation
calls, aligns every sample to a catalogue of CpG sites and fills the gaps from
the nearest observed neighbours, either by distance-weighted interpolation or
with cross-validated regression models.  Every step is a ``DataFrame ->
DataFrame`` function over one long table keyed by ``sample_id``.

Sub-packages:

* ``sources``   -- reading landed call-file lines, the catalogue, the blacklist,
  and writing result tables and per-sample files.
* ``functions`` -- column expressions and reusable distributed building blocks
  (chromosome names, distance bins, exact quantiles, ordered neighbours).
* ``operators`` -- the imputation steps: strands, coverage, grid, interpolation,
  features and models.
* ``plans``     -- end-to-end jobs and reports built from the operators.
* ``streaming`` -- incremental ingestion and imputation as deliveries land.
"""

__version__ = "0.1.0"
