"""Pointers followed to their ends, against a walk in Python."""

import numpy as np

from roadpulse.operators.chains import chain_ends


def test_chains_and_circles_end_where_a_walk_ends(spark):
    draw = np.random.default_rng(4)
    # One way of 40 nodes, a circle on itself, and random ways that meet, end or run in circles.
    step = {i: i + 1 for i in range(40)} | {50: 50} | {int(i): int(j) for i, j in zip(range(100, 180), draw.integers(100, 200, 80))}
    step |= {300: 299, 299: 298, 298: 301, 301: 299}
    expected = {}
    for start in step:
        way = [start]
        while way[-1] in step and step[way[-1]] not in way:
            way.append(step[way[-1]])
        back = step.get(way[-1])
        expected[start] = way[-1] if back is None else min(way[way.index(back) :])
    pointers = spark.createDataFrame(list(step.items()), "id long, next long")
    assert {r.id: r.end for r in chain_ends(pointers, len(step)).collect()} == expected


def test_no_pointers(spark):
    assert chain_ends(spark.createDataFrame([], "id long, next long"), 0).collect() == []
