"""Gates stop a load or a model whose checks fail, and let it pass otherwise."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from quarry.plans import trips
from quarry.session import path_exists


def test_failed_checks_stop_the_load(spark, small, tmp_path):
    target = str(tmp_path / "trips")
    with pytest.raises(trips.QualityGateError, match="freshness"):
        trips.gated_load(spark, small, target, dt.date(2030, 1, 1), required=[("freshness", "tpep_pickup_datetime")])
    assert not path_exists(spark, target)
    newest = trips.trips(spark, small).agg(F.to_date(F.max("tpep_pickup_datetime"))).first()[0]
    trips.gated_load(spark, small, target, newest, required=[("freshness", "tpep_pickup_datetime")])
    assert path_exists(spark, target)
