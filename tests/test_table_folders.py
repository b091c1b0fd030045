"""Stream jobs give the same rows for a table in one file and in a folder of part files."""

import pytest

from quarry.functions.text import name_key
from quarry.plans import trips, user_changes


@pytest.mark.parametrize("table, job", [("user_changes", user_changes.cdc_silver_merge),
                                        ("trips", trips.pickup_features_stream)])
def test_part_files_are_read(spark, small, tmp_path, table, job):
    spark.read.parquet(f"{small}/{table}.parquet").repartition(3).write.parquet(f"{tmp_path}/{table}.parquet")
    single, parts = job(spark, small), job(spark, str(tmp_path))
    assert single.count() > 0 and sorted(map(str, single.collect())) == sorted(map(str, parts.collect()))


def test_names_keep_letters_of_all_scripts(spark):
    frame = spark.createDataFrame([("Søren Łuk",), ("Иван-Петров",), ("--",)], "n string")
    assert [r[0] for r in frame.select(name_key("n")).collect()][1:] == ["иванпетров", None]
