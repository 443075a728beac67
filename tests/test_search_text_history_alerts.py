"""Set search, text featurizers and the alert stream against plain versions, on small made-up rows."""

from __future__ import annotations

import random
import time

import pytest
from pyspark.sql import functions as F

from tabforge.functions.smiles import smiles_counts
from tabforge.operators.featurize import featurize_distinct
from tabforge.plans import polymers
from tabforge.streaming import readings


def test_a_featurizer_runs_once_per_distinct_text(spark):
    calls = spark.sparkContext.accumulator(0)

    def vowels(text: str) -> tuple[int, str]:
        calls.add(1)
        return sum(c in "aeiou" for c in text), text[0]

    df = spark.createDataFrame([("tree",), ("",), (None,), ("tree",), ("oak",)] * 3, "word string").repartition(4)
    got = {tuple(r) for r in featurize_distinct(df, "word", vowels, "n int, first string").collect()}
    assert got == {("tree", True, 2, "t"), ("oak", True, 2, "o"), ("", False, None, None)} and calls.value == 3
    assert featurize_distinct(df.limit(0), "word", vowels, "n int, first string").count() == 0


def test_smiles_counts():
    assert smiles_counts("*c1ccc(cc1)O*.[Na+] ") == (10, 9, 1, 2, 6)
    for text in ["", " ", "C1CC", "C(C", "C()C", "[Na", "Xx", "C..C", "C=", "C11", "(C)", "C)", "=C", "C C"]:
        with pytest.raises(ValueError):
            smiles_counts(text)


def test_texts_and_graphs_agree_on_atoms_and_bonds(spark, small_dir):
    texts = polymers.with_mol_id(polymers.molecule_text_features(spark, small_dir), polymers.aliases(spark, small_dir))
    both = texts.where("mol_id IS NOT NULL").join(polymers.molecule_components(spark, small_dir).select(
        "mol_id", F.col("n_atoms").alias("atoms"), F.col("n_bonds").alias("bonds")), "mol_id")
    assert both.count() > 50 and both.where("NOT valid OR n_atoms <> atoms OR n_bonds <> bonds").isEmpty()


def test_alerts_survive_a_stop_midway(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("readings", "alerts", "checkpoint"))
    rows = spark.range(600).selectExpr("id % 500 AS udi", "'m' AS product_id", "timestamp_ntz '2025-01-01' AS reading_ts")
    rows.repartition(6).write.parquet(source)  # the first hundred come twice, in other files
    score = lambda df: df.withColumn("probability", F.when(F.col("udi") % 3 == 0, 0.5).otherwise(0.4))

    def start(**trigger):
        stream = readings.reading_stream(spark, source, rows.schema, max_files_per_trigger=1)
        return readings.start_alerts(stream, score, 0.5, out, checkpoint, **trigger)

    query = start(available_now=False, processing_time="0 seconds")
    while query.lastProgress is None:
        time.sleep(0.05)
    query.stop()
    assert len(list((tmp_path / "checkpoint" / "commits").glob("[0-9]*"))) < 6, "the stream had already ended"
    start().awaitTermination()
    assert sorted(r.udi for r in spark.read.parquet(out).collect()) == list(range(0, 500, 3))
