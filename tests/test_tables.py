"""Table I/O: schema-merging overwrite, refusal of self-overwrite, CSV round trip, optional reads."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from wagelake.schema import RAW_TEXT_SCHEMA
from wagelake.sources.tables import (
    SchemaConflictError,
    SelfOverwriteError,
    audit_tables,
    overwrite_table,
    publish_table,
    read_csv_inferred,
    read_csv_text,
    read_optional_csv,
    run_folder,
    write_csv,
)


def test_overwrite_merges_schema(spark):
    path = f"{run_folder(spark, 'test-merge')}/t"
    spark.createDataFrame([(1, "x"), (2, "y")], "a int, b string").write.parquet(path)
    out = overwrite_table(spark.createDataFrame([(3, 1.5)], "a int, c double"), path)
    assert out.columns == ["a", "b", "c"]
    assert out.collect() == [(3, None, 1.5)]


def test_overwrite_refuses_type_change_before_writing(spark):
    path = f"{run_folder(spark, 'test-conflict')}/t"
    spark.createDataFrame([(1, "x")], "a int, b string").write.parquet(path)
    with pytest.raises(SchemaConflictError):
        overwrite_table(spark.createDataFrame([("1",)], "a string"), path)
    assert spark.read.parquet(path).collect() == [(1, "x")]


def test_overwrite_refuses_own_input(spark):
    path = f"{run_folder(spark, 'test-self')}/t"
    spark.createDataFrame([(1,)], "a int").write.parquet(path)
    df = spark.read.parquet(path)
    with pytest.raises(SelfOverwriteError):
        overwrite_table(df.selectExpr("a + 1 AS a"), path)
    assert spark.read.parquet(path).collect() == [(1,)]


def test_second_overwrite_replaces_rows(spark):
    path = f"{run_folder(spark, 'test-twice')}/t"
    overwrite_table(spark.createDataFrame([(1,), (2,)], "a int"), path)
    out = overwrite_table(spark.createDataFrame([(5,)], "a int"), path)
    assert out.collect() == [(5,)]


# Made-up raw lines with the awkward text the dataset carries.
AWKWARD = [
    ("2024", "SE", "FT", 'x "y", z', "85000.0", "EUR", "100", "NA", "100.0", "München", "M"),
    ("2024.0", None, None, " Data\tEngineer ", "", "EUR", None, None, None, "Hybrid – Berlin", None),
    ("2023", "MI", "FT", "データサイエンティスト", "120k", "JPY", "1", "JP", "0", "JP", "S"),
    ("2023", "MI", "FT", "line\nbreak", "1", "USD", "1", "US", "0", "US", "S"),
]


def test_csv_round_trip_keeps_text(spark):
    df = spark.createDataFrame(AWKWARD, RAW_TEXT_SCHEMA)
    path = write_csv(df, run_folder(spark, "test-csv"))
    back = read_csv_text(spark, path, RAW_TEXT_SCHEMA, multi_line=True)
    assert sorted(back.collect(), key=repr) == sorted(df.collect(), key=repr)


def test_csv_write_refuses_own_input(spark):
    base = run_folder(spark, "test-csv-self")
    df = spark.createDataFrame(AWKWARD[:1], RAW_TEXT_SCHEMA)
    write_csv(df, base)
    again = read_csv_text(spark, base, RAW_TEXT_SCHEMA)
    with pytest.raises(SelfOverwriteError):
        write_csv(again, base)


def test_optional_csv_missing_path_is_empty(spark):
    missing = f"{run_folder(spark, 'test-missing')}/none.csv"
    df = read_optional_csv(spark, missing, RAW_TEXT_SCHEMA)
    assert df.count() == 0 and df.schema == RAW_TEXT_SCHEMA


def test_publish_and_audit(spark):
    publish_table(spark.createDataFrame([(1,), (2,)], "a int"), "audit_probe")
    publish_table(spark.createDataFrame([(1,)], "a int"), "audit_probe")
    rows = audit_tables(spark, ["audit_probe", "never_stored"]).collect()
    assert rows == [("audit_probe", 1)]


def test_publish_rejects_nothing_silently(spark):
    df = spark.createDataFrame([], T.StructType([T.StructField("a", T.IntegerType())]))
    assert publish_table(df, "empty_probe").count() == 0


def test_inferred_csv_drifts_to_double(spark):
    # Made-up lines: the empty field makes a later tool write 100.0, which infers as double.
    base = run_folder(spark, "test-infer")
    df = spark.createDataFrame([("2024", "100.0"), ("2023", None)], "work_year string, remote_ratio string")
    write_csv(df, base)
    inferred = read_csv_inferred(spark, base)
    assert dict(inferred.dtypes) == {"work_year": "int", "remote_ratio": "double"}


def test_register_table_names_files_without_copying_or_deleting(spark):
    from wagelake.sources.tables import load_snapshot, register_table

    first = f"{run_folder(spark, 'test-register')}/t"
    second = f"{run_folder(spark, 'test-register')}/t"
    spark.createDataFrame([(1,)], "a int").write.parquet(first)
    spark.createDataFrame([(2,), (3,)], "a int").write.parquet(second)
    assert register_table(spark, first, "register_probe").collect() == [(1,)]
    assert sorted(register_table(spark, second, "register_probe").collect()) == [(2,), (3,)]
    assert spark.read.parquet(first).collect() == [(1,)]
    assert load_snapshot(spark, first, "snapshot_probe").collect() == [(1,)]
