"""Amounts passed on along chains, against the solution of the linear equations that they obey. All flows are made up for the tests."""

import numpy as np
import pytest

from quarry.operators.settlement import settle


def settled(spark, flows):
    return {r.node: (r.own, r.settled) for r in settle(spark.createDataFrame(flows, "source string, target string, amount double")).collect()}


def test_shares_pass_on(spark):
    got = settled(spark, [("a", "a", 6.0), ("a", "b", 4.0), ("b", "b", 5.0), ("b", "c", 5.0)])
    assert got == {"a": (10, pytest.approx(6)), "b": (10, pytest.approx(7)), "c": (0, pytest.approx(7))}


def test_long_chains_and_slow_circles(spark):
    chain = [(f"n{i:02}", f"n{i + 1:02}", 1.0) for i in range(20)]
    circle = [("x", "y", 999.0), ("x", "x", 1.0), ("y", "x", 10.0)]
    got = settled(spark, chain + circle)
    assert got["n20"] == (0, pytest.approx(20)) and got["n05"] == (1, 0)
    assert got["x"][1] == pytest.approx(1010) and got["y"][1] == 0


def test_circles_that_keep_nothing_hold_what_they_catch(spark):
    got = settled(spark, [("p", "q", 3.0), ("q", "p", 2.0), ("r", "p", 1.0), ("r", "r", 1.0), ("s", "p", 1.0), ("s", "t", 3.0)])
    assert {k: v[1] for k, v in got.items()} == pytest.approx({"p": 0, "q": 0, "r": 1, "s": 0, "t": 3})


def test_random_flows_solve_their_equations(spark):
    rng, n = np.random.default_rng(3), 12
    amounts = rng.integers(1, 9, (n, n)) * (rng.random((n, n)) < 0.25) + np.diag(np.full(n, 0.5))
    got = settled(spark, [(str(i), str(j), float(amounts[i, j])) for i, j in zip(*np.nonzero(amounts))])
    own = amounts.sum(axis=1)
    shares = amounts / own[:, None]
    keep = np.diag(shares).copy()
    passed = np.linalg.solve(np.eye(n) - (shares - np.diag(keep)).T, own)
    assert [got[str(i)][1] for i in range(n)] == pytest.approx(passed * keep)


def test_no_flows(spark):
    assert settled(spark, []) == {}
