"""Readers, writers and table registration on files written here."""

from __future__ import annotations

import glob
import gzip
import os
import uuid

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from facetry.sources.readers import detect_format, read_csv_text, read_table
from facetry.sources.writers import write_parquet_zstd

# Made-up export rows covering quoting cases.
CSV_TEXT = (
    "id,name,note,code\n"
    '1,"Smith, J.","said ""hi""",007\n'
    '2,plain,"two\nlines",\n'
    '3,,back\\slash,""\n'
    "4, lead and trail ,x,0010\n"
)


def _write(folder: str, name: str, text: str, compress: bool = False) -> str:
    path = os.path.join(folder, name)
    if compress:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)
    return path


def test_csv_is_read_as_text_with_quoting(spark, scratch):
    df = read_csv_text(spark, _write(scratch, "x.csv", CSV_TEXT))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 4
    rows = sorted(tuple(r) for r in df.collect())
    assert rows == [
        ("1", "Smith, J.", 'said "hi"', "007"),
        ("2", "plain", "two\nlines", None),
        ("3", None, "back\\slash", None),
        ("4", " lead and trail ", "x", "0010"),
    ]


def test_gzip_csv_reads_like_plain(spark, scratch):
    plain = read_table(spark, _write(scratch, "x.csv", CSV_TEXT))
    packed = read_table(spark, _write(scratch, "y.csv.gz", CSV_TEXT, compress=True))
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, packed.collect()))


def test_header_only_csv_has_no_rows(spark, scratch):
    df = read_csv_text(spark, _write(scratch, "h.csv", "a,b\n"))
    assert df.columns == ["a", "b"] and df.count() == 0


def test_ragged_csv_fails(spark, scratch):
    df = read_csv_text(spark, _write(scratch, "r.csv", "a,b\n1,2\n3,4,5\n"))
    with pytest.raises((PySparkException, Py4JJavaError)):
        df.collect()


def test_duplicate_headers_are_refused(spark, scratch):
    with pytest.raises(ValueError):
        read_csv_text(spark, _write(scratch, "d.csv", "k,k\n1,2\n"))


def test_format_comes_from_the_name():
    assert detect_format("s3a://b/x.parquet") == "parquet"
    assert detect_format("/d/x.csv") == "csv"
    assert detect_format("/d/x.csv.gz") == "csv"
    assert detect_format("/d/a.parquet.d/b.csv") == "csv"
    with pytest.raises(ValueError):
        detect_format("/d/x.json")


def test_written_parquet_is_zstd(spark, scratch):
    path = write_parquet_zstd(spark.range(100).selectExpr("id", "cast(id as string) s"), os.path.join(scratch, "out"))
    files = glob.glob(os.path.join(path, "*.parquet"))
    assert files
    meta = pq.ParquetFile(files[0]).metadata
    assert meta.row_group(0).column(0).compression == "ZSTD"


def test_plain_csv_is_split_unless_fields_hold_newlines(spark, tmp_path):
    # Made-up exports: the second has one field with a newline, far from the start.
    plain, broken = tmp_path / "plain.csv", tmp_path / "broken.csv"
    lines = [f'{i},"a ""quoted"", text"' for i in range(5000)]
    plain.write_text("\n".join(["id,text", *lines]) + "\n")
    broken.write_text("\n".join(["id,text", *lines, '5000,"two\nlines"']) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        split, whole = read_table(spark, str(plain)), read_table(spark, str(broken))
        assert split.rdd.getNumPartitions() > 3
        assert {tuple(r) for r in split.collect()} == {(str(i), 'a "quoted", text') for i in range(5000)}
        assert split.count() == 5000 and whole.count() == 5001
        assert whole.where("id = '5000'").first().text == "two\nlines"
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
