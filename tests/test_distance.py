"""Degrees of separation against a search in plain Python."""

from __future__ import annotations

import random

from tidemark.plans import titles


def test_people_distance(spark):
    pick = random.Random(5)
    links = [(f"t{t}", f"n{min(59, 2 * t + pick.randrange(4))}") for t in range(30) for _ in range(3)] + [("t1", None), (None, "n2"), ("far", "x"), ("far", "y")]
    links += [("t3", f"n{i}") for i in range(4, 9)] * 2
    cast = {}
    for title, name in links:
        if title and name:
            cast.setdefault(title, set()).add(name)
    credits = spark.createDataFrame(links, "imdb_title_id string, imdb_name_id string")
    people = spark.createDataFrame([("n1", "Ada"), ("x", None)], "imdb_name_id string, name string")
    names = {n for held in cast.values() for n in held}
    busiest = min(names, key=lambda n: (-sum(n in held for held in cast.values()), n))
    for start in (None, "n1", "x"):
        expected, newest = {}, {start or busiest}
        while newest:
            expected |= dict.fromkeys(newest, len(set(expected.values())))
            newest = {n for held in cast.values() if held & newest for n in held} - expected.keys()
        found = titles.people_distance(credits, people, start).collect()
        assert len(found) == len(expected) and {r.imdb_name_id: r.distance for r in found} == expected
        assert all(r.name == ("Ada" if r.imdb_name_id == "n1" else None) for r in found)
    assert titles.people_distance(credits.limit(0), people).count() == 0
