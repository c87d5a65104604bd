"""CSV sink and reader: exact round trips of free text, white space, empty strings and nulls."""

from __future__ import annotations

import tempfile

from edupanel import jobs
from edupanel.sources.csv import read_csv, write_csv
from edupanel.sources.schemas import PROVIDERS
from edupanel.sources.tables import Tables

from helpers import assert_same_rows


def test_decisions_round_trip(spark, mid_dir):
    got = jobs.csv_round_trip(spark, mid_dir).toPandas()
    exp = Tables(spark, mid_dir).regulator_decisions().toPandas()
    assert_same_rows(got, exp)


def test_round_trip_of_awkward_values(spark):
    # Made-up provider rows with commas, quotes, a line break, padding, an empty string and nulls.
    rows = [
        ('Institute of "Arts", Music', 1, "PRV1 ", None, "", "for_profit", "other", "private", None),
        ("Line\nbreak  ", 2, "\tPRV2", "IRU", "current", "not_for_profit", "TAFE", "public", "TAFE"),
    ]
    df = spark.createDataFrame(rows, PROVIDERS)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/providers"
    write_csv(df, path)
    back = read_csv(spark, path, PROVIDERS, multiline=True, missing_tokens=[])
    assert_same_rows(back.toPandas(), df.toPandas())


def test_reader_selects_by_header_name_and_strips_bom(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    with open(folder + "/averages.csv", "w", encoding="utf-8") as fh:
        fh.write("\ufeffref_year,TEQSA_type,ssr_all_type_avg,sessional_prop_type_avg,ssr_salaried_type_avg\r\n")
        fh.write("2016,university,16.5,0.25,NA\r\n")
    from edupanel.sources.schemas import SECTOR_AVERAGES

    row = read_csv(spark, folder + "/averages.csv", SECTOR_AVERAGES).collect()[0]
    assert (row.TEQSA_type, row.ref_year, row.ssr_all_type_avg, row.ssr_salaried_type_avg) == ("university", 2016, 16.5, None)


def test_large_tables_are_written_in_files_of_limited_rows(spark, tmp_path):
    write_csv(spark.range(25).coalesce(1), f"{tmp_path}/rows.csv", file_rows=10)
    assert len(list(tmp_path.glob("rows.csv/part-*.csv"))) == 3
    assert spark.read.option("header", True).csv(f"{tmp_path}/rows.csv").count() == 25
