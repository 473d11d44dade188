"""Schema mirroring logic, with the database reads replaced by small local tables built here."""

from __future__ import annotations

from tidemark.sources import jdbc


def test_mirror_copies_listed_objects_in_lower_case(spark, monkeypatch):
    # Made-up catalog and tables standing in for a remote database.
    remote = {
        'S."PRODUCTS"': spark.createDataFrame([(1, "a"), (2, "b")], "id int, name string"),
        'S."BLACK_PRODUCTS"': spark.createDataFrame([(2, "b")], "id int, name string"),
    }
    queries = []

    def fake_query(spark_, url, query, **options):
        queries.append(query)
        return spark_.createDataFrame([("PRODUCTS",), ("BLACK_PRODUCTS",)], "table_name string")

    def fake_table(spark_, url, table, partition_column=None, num_partitions=8, **options):
        return remote[table]

    monkeypatch.setattr(jdbc, "read_jdbc_query", fake_query)
    monkeypatch.setattr(jdbc, "read_jdbc_table", fake_table)
    for _ in range(2):  # a second run overwrites the copies
        out = jdbc.mirror_jdbc_schema(spark, "jdbc:none", "S", user="u", password="p")
    assert sorted(tuple(r) for r in out.collect()) == [("black_products", 1), ("products", 2)]
    assert spark.table("products").count() == 2 and spark.table("black_products").count() == 1
    assert "table_schema = 'S'" in queries[0]


def test_mirror_of_empty_schema(spark, monkeypatch):
    monkeypatch.setattr(jdbc, "read_jdbc_query",
                        lambda s, url, q, **o: s.createDataFrame([], "table_name string"))
    assert jdbc.mirror_jdbc_schema(spark, "jdbc:none", "EMPTY").count() == 0
