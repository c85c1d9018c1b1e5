"""External tables over text files: unchanged values, files that arrive later, names that go without their files."""

from __future__ import annotations

import os

import pytest

from cardlake.schemas import RAW_SCHEMAS, RAW_TABLES
from cardlake.sources.external import declare_csv_table, declare_exports, refresh, text_profile

ROWS = [("1", ' edge "quoted", text '), ("007", "two\nlines; é𝄞"), ("3", None), ("4", "")]


def write(spark, rows, folder, schema, sep=","):
    spark.createDataFrame(rows, schema).write.mode("append").options(
        header=True, sep=sep, escape='"', quoteAll=True, emptyValue="", nullValue="", ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False).csv(folder)


def test_files_are_read_in_place_and_later_ones_after_a_refresh(spark, scratch):
    schema = spark.createDataFrame([], "id string, note string").schema
    write(spark, ROWS, f"{scratch}/notes", schema, ";")
    declare_csv_table(spark, "notes", f"{scratch}/notes", schema, sep=";")
    files = set(os.listdir(f"{scratch}/notes"))
    assert {tuple(r) for r in spark.table("notes").collect()} == {(i, t or None) for i, t in ROWS}
    write(spark, [("5", "late")], f"{scratch}/notes", schema, ";")
    refresh(spark, ["notes"])
    assert spark.sql("SELECT note FROM notes WHERE id = '5'").first().note == "late"
    profile = {tuple(r) for r in text_profile(spark, ["notes"]).collect()}
    assert profile == {("notes", "id", 1, 5, 5, 7), ("notes", "note", 2, 5, 3, sum(len(t or "") for _, t in ROWS) + 4)}
    declare_csv_table(spark, "notes", f"{scratch}/notes", schema, sep=";")  # the name can be given again
    spark.sql("DROP TABLE notes")
    assert files < set(os.listdir(f"{scratch}/notes"))


def test_a_file_with_other_columns_fails_the_query(spark, scratch):
    schema = spark.createDataFrame([], "id string, note string").schema
    write(spark, ROWS, f"{scratch}/swapped", spark.createDataFrame([], "note string, id string").schema)
    declare_csv_table(spark, "swapped", f"{scratch}/swapped", schema)
    with pytest.raises(Exception, match="(?i)header"):
        spark.table("swapped").collect()
    spark.sql("DROP TABLE swapped")


def test_all_exports_get_names(spark, scratch):
    for table in RAW_TABLES:
        row = tuple(f"{name} of {table}" for name in RAW_SCHEMAS[table].names)
        write(spark, [row] * 3, f"{scratch}/{table}", RAW_SCHEMAS[table], ";" if table == "transactions_raw" else ",")
    names = declare_exports(spark, scratch)
    found = text_profile(spark, names.values()).collect()
    assert {(r.table_name, r.column_name): (r.row_count, r.filled) for r in found} == {(t, c): (3, 3) for t in RAW_TABLES for c in RAW_SCHEMAS[t].names}
    for name in names.values():
        spark.sql(f"DROP TABLE {name}")
