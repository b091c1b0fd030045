"""The history of users, delivered at once and in parts that arrive out of order."""

from pyspark.sql import functions as F

from quarry.operators import dimension
from quarry.plans import user_changes as U


def test_late_deliveries_give_the_same_history(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(dimension, "PART_ROWS", 100)  # several parts
    changes = U.changes(spark, small)
    whole = U.user_history_dimension(spark, small)
    for turn in (2, 0, 1, 0):  # one delivery comes twice
        delivery = changes.where(F.pmod(F.xxhash64("change_seq"), F.lit(3)) == turn)
        merged = dimension.merge_history(delivery, str(tmp_path / "history"), U.KEY, *U.ORDER, U.VALUES)
    assert merged.exceptAll(whole).isEmpty() and whole.exceptAll(merged).isEmpty() and not whole.isEmpty()


def test_small_deliveries_leave_other_parts_alone(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(dimension, "PART_ROWS", 100)
    changes = U.changes(spark, small)
    store = tmp_path / "history"
    dimension.merge_history(changes, str(store), U.KEY, *U.ORDER, U.VALUES)
    files = lambda: {p for p in store.rglob("*.parquet") if "/versions/" in str(p)}
    before = files()
    one = changes.where(F.col("id") == changes.agg(F.min("id")).first()[0])
    dimension.merge_history(one, str(store), U.KEY, *U.ORDER, U.VALUES)
    assert len(before) > 2 and len(before - files()) == 1
