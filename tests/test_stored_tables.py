"""Replacing stored tables: one write, and the earlier table survives a failure."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from formtally import jobs
from formtally.sources import ingest, store, tables


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_failure_while_writing_keeps_the_earlier_table(spark, workdir):
    path = os.path.join(workdir, "t")
    store.replace_table(spark.range(5), path)
    with pytest.raises(Exception):
        store.replace_table(spark.range(100).withColumn(
            "id", F.when(F.col("id") < 99, F.col("id")).otherwise(F.raise_error(F.lit("made-up failure")).cast("bigint"))),
            path)
    assert spark.read.parquet(path).count() == 5
    assert os.listdir(workdir) == ["t"]


def test_a_table_can_be_rebuilt_from_itself(spark, workdir):
    path = os.path.join(workdir, "t")
    store.replace_table(spark.range(5), path)
    store.replace_table(spark.read.parquet(path).where("id > 2"), path)
    assert rows(spark.read.parquet(path)) == [(3,), (4,)]


def test_a_table_of_another_process_is_kept_aside(spark, workdir):
    path = os.path.join(workdir, "t")
    spark.range(3).write.parquet(path)
    store.replace_table(spark.range(1), path)
    aside = [n for n in os.listdir(workdir) if n != "t"]
    assert spark.read.parquet(path).count() == 1
    assert len(aside) == 1 and aside[0].startswith("_t-replaced-")


def test_empty_record_type_survives_loading(spark, odd, workdir):
    subs, fields = tables.submissions(spark, odd), tables.form_fields(spark, odd)
    made_up = subs.limit(3).withColumn("Section", F.lit(""))
    stored = ingest.ingest_submissions(made_up, fields, os.path.join(workdir, "typed"))
    assert [r["Section"] for r in stored.collect()] == ["", "", ""]


def test_unreadable_lines_of_a_csv_export_are_set_aside(spark, odd, workdir):
    # A made-up export: columns in another order, one unknown, quotes and line
    # breaks in text, and one line with too many values.
    os.makedirs(os.path.join(workdir, "in"))
    with open(os.path.join(workdir, "in", "a.csv"), "w") as fh:
        fh.write('Remarks,Shoe_Size,submission_id\n" said ""hi"",\nleft ",44,7\n"",43,x\n1,2,3,4,5\n')
    out = jobs.load_text_export(spark, odd, os.path.join(workdir, "in"), out_dir=workdir)
    assert sorted(((r["submission_id"], r["Remarks"]) for r in out.collect()), key=repr) == [
        (7, ' said "hi",\nleft '), (None, None)]
    aside = spark.read.parquet(os.path.join(workdir, "submissions_unreadable")).collect()
    assert [r[0].strip() for r in aside] == ["1,2,3,4,5"]
