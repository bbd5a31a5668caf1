"""Graph jobs: SQL checks and a small movie graph."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.plans import graph as plans
from tests.oracle import assert_same_rows, duckdb_rows

CASES = [
    (plans.load_movie_graph, plans.GRAPH_LOAD_SQL),
    (plans.add_movie_nodes, plans.CREATE_NODES_SQL),
    (plans.add_acting_relationships, plans.CREATE_EDGES_SQL),
    (plans.rate_old_movies, plans.SET_PROPERTIES_SQL),
    (plans.drop_acting_of_chosen_people, plans.DELETE_EDGES_SQL),
    (plans.movie_nodes, plans.MOVIE_NODES_SQL),
    (plans.movies_of_chosen_actors, plans.NEIGHBOURS_SQL),
    (plans.directed_and_produced, plans.BOTH_RELATIONS_SQL),
    (plans.people_who_never_acted, plans.WITHOUT_RELATION_SQL),
    (plans.busy_actors, plans.DEGREE_FILTER_SQL),
    (plans.movie_cast_sizes, plans.MOVIE_CAST_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql(spark, sf_mid, job, sql):
    assert_same_rows(job(spark, sf_mid).collect(), duckdb_rows(sf_mid, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_on_odd_rows(spark, odd_dir, job, sql):
    assert_same_rows(job(spark, odd_dir).collect(), duckdb_rows(odd_dir, sql))


def _small(spark):
    nodes = spark.createDataFrame(
        [(1, "Movie", "A", 2020, None), (2, "Movie", "B", 2022, None), (3, "Person", None, None, "P"),
         (4, "Person", None, None, "Q"), (5, "Person", None, None, "R")],
        "element_id bigint, label string, title string, released bigint, name string",
    )
    rels = spark.createDataFrame(
        [(10, 3, 2, "ACTED_IN", ["x"]), (11, 4, 2, "ACTED_IN", ["y"]), (12, 2, 5, "ACTED_IN", []),
         (13, 5, 1, "ACTED_IN", None), (14, 5, 1, "ACTED_IN", None), (15, 5, 2, "ACTED_IN", None),
         (16, 3, 1, "DIRECTED", None), (17, 3, 1, "PRODUCED", None), (18, 3, 1, "PRODUCED", None)],
        "element_id bigint, src bigint, dst bigint, type string, roles array<string>",
    )
    return nodes, rels


def test_small_graph_patterns(spark):
    nodes, rels = _small(spark)
    never = graph.without_relation(nodes.union(spark.createDataFrame([(6, "Person", None, None, "S")], nodes.schema)),
                                   rels, "ACTED_IN", "Person", "Movie")
    assert [r.element_id for r in never.collect()] == [6]
    busy = graph.degree_above(nodes, rels, "ACTED_IN", "Person", "Movie", 3).collect()
    assert [(r.element_id, r.degree) for r in busy] == [(5, 4)]
    both = graph.both_relations(nodes, rels, "DIRECTED", "PRODUCED", "Movie").collect()
    assert [(r.node_id, r.movie_id) for r in both] == [(3, 1)]
    kept = graph.delete_relationships(nodes, rels, F.col("element_id") == 5, "ACTED_IN")
    assert sorted(r.element_id for r in kept.collect()) == [10, 11, 12, 16, 17, 18]


def test_relationship_to_missing_node_is_refused(spark):
    nodes, rels = _small(spark)
    new = spark.createDataFrame([(20, 3, 99, "ACTED_IN", ["z"])], rels.schema)
    with pytest.raises(graph.DanglingRelationship):
        graph.create_relationships(nodes, rels, new)
