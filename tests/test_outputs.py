"""Result files, sample-partitioned tables and restartable streams."""

from __future__ import annotations

import os
import random

import pandas as pd

from methylgrid.plans import impute, ingest
from methylgrid.sources import landing, sinks, tables
from methylgrid.streaming import deliveries


def test_result_files_round_trip(spark, small_tables, scratch_dir):
    result = impute.impute_cohort(spark, small_tables, write_files=False)
    samples = sorted(r.sample_id for r in result.select("sample_id").distinct().collect())
    out = os.path.join(scratch_dir, "files")
    os.makedirs(out)
    # A stale file of the same name must be replaced, not appended to.
    with open(os.path.join(out, sinks.result_file_name(samples[0])), "w") as fh:
        fh.write("stale\n")
    sinks.write_sample_files(result, out, samples + ["no-rows"])
    # Hidden names are the local file system's checksum files.
    visible = sorted(n for n in os.listdir(out) if not n.startswith("."))
    assert visible == sorted(sinks.result_file_name(s) for s in samples + ["no-rows"])
    with open(os.path.join(out, sinks.result_file_name("no-rows"))) as fh:
        assert fh.read() == "chr\tstart\tend\tstrand\tsample\tavg\n"
    for s in samples:
        path = os.path.join(out, sinks.result_file_name(s))
        with open(path) as fh:
            assert fh.readline() == "chr\tstart\tend\tstrand\tsample\tavg\n"
        back = sinks.read_sample_file(spark, path).toPandas()
        want = result.where(f"sample_id = '{s}'").drop("sample_id").toPandas()
        key = ["chr", "start"]
        back = back.sort_values(key).reset_index(drop=True)
        want = want.sort_values(key).reset_index(drop=True)
        assert back[key + ["end", "sample"]].equals(want[key + ["end", "sample"]])
        assert ((back.avg - want.avg).abs() < 1e-9).all()
        assert (back.strand.fillna("") == want.strand.fillna("")).all()


def test_ordered_text_joins_lines_before_they_reach_the_writer(spark, scratch_dir):
    block = 1 << sinks.TEXT_BLOCK_BITS
    places = [None, 0, 1, block - 1, block, 3 * block + 7]
    rows = [(name, group, place, f"{group} {place}") for name in ("a b", "c") for group in ("1", "10", "2") for place in places]
    random.Random(5).shuffle(rows)
    lines = spark.createDataFrame(rows, "name string, part string, place long, line string").repartition(3)
    out = os.path.join(scratch_dir, "text")
    sinks.write_ordered_text(lines, out, "name", ["part", "place"])
    for name in ("a b", "c"):
        folder = os.path.join(out, f"name={name}")
        (part,) = [n for n in os.listdir(folder) if n.startswith("part-")]
        with open(os.path.join(folder, part)) as fh:
            assert fh.read().splitlines() == [f"{group} {place}" for group in ("1", "10", "2") for place in places]


def _split_lines(spark, tables: str, folder: str, parts: int) -> None:
    """Write the landed lines as several files in shuffled order, with some rows repeated."""
    pdf = spark.read.parquet(f"{tables}/bed_lines.parquet").toPandas()
    pdf = pd.concat([pdf, pdf.sample(frac=0.05, random_state=1)]).sample(frac=1.0, random_state=2)
    chunks = [pdf.iloc[i::parts] for i in range(parts)]
    random.Random(3).shuffle(chunks)
    os.makedirs(folder)
    for i, chunk in enumerate(chunks):
        spark.createDataFrame(chunk).write.parquet(f"{folder}/part-{i:03d}")


def test_stream_ingest_equals_batch_and_restarts(spark, small_tables, scratch_dir):
    source = os.path.join(scratch_dir, "landing")
    os.makedirs(source)
    staging = os.path.join(scratch_dir, "staging")
    _split_lines(spark, small_tables, staging, 4)
    state = os.path.join(scratch_dir, "state")
    batch = ingest.parse_calls(spark, small_tables).toPandas()
    key = ["sample_id", "chr", "start", "strand"]
    for i, part in enumerate(sorted(os.listdir(staging))):
        # Deliveries land one file at a time; each run resumes from saved progress.
        for f in os.listdir(os.path.join(staging, part)):
            if f.endswith(".parquet"):
                os.link(os.path.join(staging, part, f), os.path.join(source, f"{i:03d}-{f}"))
        deliveries.ingest_stream(spark, source, state, max_files_per_trigger=1)
    got = tables.read_table(spark, f"{state}/calls", tables.CALLS_SCHEMA).toPandas()[batch.columns]
    merged = got.merge(batch, on=key, how="outer", indicator=True)
    assert (merged["_merge"] == "both").all()
    assert len(got) == len(batch)
    deliveries.ingest_stream(spark, source, state, max_files_per_trigger=1)
    again = tables.read_table(spark, f"{state}/calls", tables.CALLS_SCHEMA).count()
    assert again == len(batch)
    bad = tables.read_table(spark, f"{state}/quarantine", tables.QUARANTINE_SCHEMA).count()
    assert bad == landing.quarantine_bad_lines(spark.read.parquet(f"{small_tables}/bed_lines.parquet")).count()
