"""Laws that reports without exact reference SQL must obey."""

from __future__ import annotations

from methylgrid.plans import impute, quality, training


def test_distance_sweep_is_monotone(spark, small_tables):
    rows = sorted(impute.distance_limit_sweep(spark, small_tables).collect(), key=lambda r: r.max_distance)
    assert [r.max_distance for r in rows] == [250, 500, 1000, 2000, 5000]
    assert len({r.n_missing for r in rows}) == 1
    for a, b in zip(rows, rows[1:]):
        assert a.n_fillable <= b.n_fillable and a.loo_sites <= b.loo_sites


def test_masked_holdout_bounds(spark, small_tables):
    for r in impute.masked_holdout_evaluation(spark, small_tables).collect():
        assert 0 <= r.n_filled <= r.n_held
        if r.n_filled:
            assert 0 <= r.mae <= r.rmse + 1e-12


def test_training_set_sizes_are_nested(spark, small_tables):
    for r in training.training_set_sizes(spark, small_tables).collect():
        assert r.n_training <= r.n_with_error - r.n_trimmed <= r.n_known


def test_qc_summary_counts_are_nested(spark, small_tables):
    for r in quality.sample_qc_summary(spark, small_tables).collect():
        assert r.n_calls + r.n_invalid <= r.n_lines
        assert r.n_on_catalogue <= r.n_observed <= r.n_merged


def test_export_report_matches_the_run(spark, small_tables, scratch_dir):
    report = {r.sample_id: r for r in impute.export_sample_beds(spark, small_tables, scratch_dir).collect()}
    result = impute.impute_cohort(spark, small_tables, write_files=False).toPandas()
    for sample, g in result.groupby("sample_id"):
        assert report[sample].n_rows == len(g)
        assert report[sample].n_imputed == int((g["sample"] == "imputed").sum())
        assert report[sample].file_name == f"imputed_{sample}.bed"
