"""Movie-graph jobs over a property-graph export (nodes and relationships in one
table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.operators import graph, separation, triangles
from tessera.session import fresh_dir, read_table
from tessera.sources import tables

# Nodes and relationships added by the create jobs.
NEW_NODES = [
    (-1, "Movie", "Northern Lantern", 2020, "Lantern", None, None),
    (-2, "Movie", "Copper Orbit", 2022, None, None, None),
    (-3, "Person", None, None, None, "Edmund Rakowiak", 1985),
    (-4, "Person", None, None, None, "Kalina Zeta", 1967),
]
NEW_NODE_SCHEMA = "element_id bigint, label string, title string, released bigint, tagline string, name string, born bigint"
NEW_RELATIONSHIPS = [(-5, -3, -2, "ACTED_IN", ["Keeper"]), (-6, -4, -2, "ACTED_IN", ["Pilot"])]
NEW_RELATIONSHIP_SCHEMA = "element_id bigint, src bigint, dst bigint, type string, roles array<string>"

# Property change on old movies.
OLD_MOVIE_BEFORE = 1960
NEW_STARS = 8.4
NEW_BOX_OFFICE = 10_000_000


def _graph(spark: SparkSession, tables_dir: str):
    return graph.split_export(read_table(spark, tables_dir, "movie_graph"))


NODES_SQL = "(SELECT * FROM movie_graph WHERE kind = 'node')"
RELS_SQL = "(SELECT * FROM movie_graph WHERE kind = 'relationship')"


def load_movie_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split the export into node and relationship tables, quarantining relationships
    whose ends are not nodes; returns every relationship's outcome."""
    nodes, rels = _graph(spark, tables_dir)
    folder = fresh_dir(spark, "movie_graph")
    nodes = tables.write_table(nodes, f"{folder}/nodes")
    decided = graph.classify_relationships(nodes, rels).checkpoint(eager=True)
    decided.where(F.col("outcome") == "kept").drop("outcome").write.parquet(f"{folder}/relationships")
    decided.where(F.col("outcome") == "dangling").write.parquet(f"{folder}/quarantine")
    return decided.select("element_id", "src", "dst", "type", "outcome")


GRAPH_LOAD_SQL = f"""
SELECT element_id, src, dst, type,
       CASE WHEN src IN (SELECT element_id FROM {NODES_SQL} n1) AND dst IN (SELECT element_id FROM {NODES_SQL} n2)
            THEN 'kept' ELSE 'dangling' END AS outcome
FROM {RELS_SQL} r
"""


def _with_new_nodes(spark, tables_dir):
    nodes, rels = _graph(spark, tables_dir)
    new = spark.createDataFrame(NEW_NODES, NEW_NODE_SCHEMA)
    return graph.create_nodes(nodes, new), rels


def add_movie_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nodes after adding two movies and two people."""
    nodes, _ = _with_new_nodes(spark, tables_dir)
    return nodes.select("element_id", "label", "title", "released", "name", "born")


_NEW_NODES_VALUES = ", ".join(
    "(" + ", ".join("NULL" if v is None else (f"'{v}'" if isinstance(v, str) else str(v)) for v in row) + ")"
    for row in NEW_NODES
)

CREATE_NODES_SQL = f"""
SELECT element_id, label, title, released, name, born FROM {NODES_SQL} n
UNION ALL
SELECT * EXCLUDE (tagline) FROM (VALUES {_NEW_NODES_VALUES}) v(element_id, label, title, released, tagline, name, born)
"""


def add_acting_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All relationships after adding two ACTED_IN relationships to the new movie."""
    nodes, rels = _with_new_nodes(spark, tables_dir)
    new = spark.createDataFrame(NEW_RELATIONSHIPS, NEW_RELATIONSHIP_SCHEMA)
    return graph.create_relationships(nodes, rels, new).select(*graph.RELATIONSHIP_COLUMNS)


CREATE_EDGES_SQL = f"""
SELECT element_id, src, dst, type, roles FROM {RELS_SQL} r
UNION ALL SELECT -5, -3, -2, 'ACTED_IN', ['Keeper'] UNION ALL SELECT -6, -4, -2, 'ACTED_IN', ['Pilot']
"""


def rate_old_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies released before 1960 get stars, box office and release year 1960."""
    nodes, _ = _graph(spark, tables_dir)
    changed = graph.set_properties(
        nodes,
        (F.col("label") == "Movie") & (F.col("released") < OLD_MOVIE_BEFORE),
        {"stars": F.lit(NEW_STARS), "box_office": F.lit(NEW_BOX_OFFICE), "released": F.lit(OLD_MOVIE_BEFORE)},
    )
    return graph.nodes_with_label(changed, "Movie").select("element_id", "released", "stars", "box_office")


SET_PROPERTIES_SQL = f"""
SELECT element_id,
       CASE WHEN released < {OLD_MOVIE_BEFORE} THEN {OLD_MOVIE_BEFORE} ELSE released END AS released,
       CASE WHEN released < {OLD_MOVIE_BEFORE} THEN {NEW_STARS} ELSE stars END AS stars,
       CASE WHEN released < {OLD_MOVIE_BEFORE} THEN {NEW_BOX_OFFICE} ELSE box_office END AS box_office
FROM {NODES_SQL} n WHERE label = 'Movie'
"""


def drop_acting_of_chosen_people(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete ACTED_IN relationships from people whose id divides by 10; write the
    relationship table and return what remains."""
    nodes, rels = _graph(spark, tables_dir)
    kept = graph.delete_relationships(
        nodes, rels, (F.col("label") == "Person") & (F.col("element_id") % 10 == 0), "ACTED_IN"
    )
    written = tables.write_table(kept, f"{fresh_dir(spark, 'movie_graph')}/relationships")
    return written.select("element_id", "src", "dst", "type")


DELETE_EDGES_SQL = f"""
SELECT element_id, src, dst, type FROM {RELS_SQL} r
WHERE NOT COALESCE(type = 'ACTED_IN' AND src IN (SELECT element_id FROM {NODES_SQL} n
                                                  WHERE label = 'Person' AND element_id % 10 = 0), false)
"""


def movie_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All nodes labelled Movie with their movie properties."""
    nodes, _ = _graph(spark, tables_dir)
    return graph.nodes_with_label(nodes, "Movie").select(
        "element_id", "title", "released", "tagline", "stars", "box_office"
    )


MOVIE_NODES_SQL = f"SELECT element_id, title, released, tagline, stars, box_office FROM {NODES_SQL} n WHERE label = 'Movie'"


def movies_of_chosen_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies that people named 'Ines ...' acted in, one row per relationship."""
    nodes, rels = _graph(spark, tables_dir)
    chosen = (F.col("label") == "Person") & F.col("name").startswith("Ines ")
    return graph.neighbours(nodes, rels, chosen, "ACTED_IN", "Movie")


NEIGHBOURS_SQL = f"""
SELECT r.element_id, r.src AS person_id, r.dst AS movie_id, m.title
FROM {RELS_SQL} r JOIN {NODES_SQL} m ON m.element_id = r.dst AND m.label = 'Movie'
WHERE r.type = 'ACTED_IN'
  AND r.src IN (SELECT element_id FROM {NODES_SQL} p WHERE label = 'Person' AND starts_with(name, 'Ines '))
"""


def directed_and_produced(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies that the same node both directed and produced."""
    nodes, rels = _graph(spark, tables_dir)
    return graph.both_relations(nodes, rels, "DIRECTED", "PRODUCED", "Movie")


BOTH_RELATIONS_SQL = f"""
SELECT DISTINCT d.src AS node_id, d.dst AS movie_id, m.title
FROM {RELS_SQL} d
JOIN {RELS_SQL} p ON p.src = d.src AND p.dst = d.dst AND p.type = 'PRODUCED'
JOIN {NODES_SQL} m ON m.element_id = d.dst AND m.label = 'Movie'
WHERE d.type = 'DIRECTED'
"""

_ACTING_LINKS_SQL = f"""
(SELECT CASE WHEN s.label = 'Person' AND t.label = 'Movie' THEN r.src
             WHEN t.label = 'Person' AND s.label = 'Movie' THEN r.dst END AS node_id
 FROM {RELS_SQL} r JOIN {NODES_SQL} s ON s.element_id = r.src JOIN {NODES_SQL} t ON t.element_id = r.dst
 WHERE r.type = 'ACTED_IN')
"""


def people_who_never_acted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with no ACTED_IN relationship to or from a movie."""
    nodes, rels = _graph(spark, tables_dir)
    return graph.without_relation(nodes, rels, "ACTED_IN", "Person", "Movie").select("element_id", "name", "born")


WITHOUT_RELATION_SQL = f"""
SELECT element_id, name, born FROM {NODES_SQL} n
WHERE label = 'Person' AND element_id NOT IN (SELECT node_id FROM {_ACTING_LINKS_SQL} l WHERE node_id IS NOT NULL)
"""


def busy_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People with more than three ACTED_IN relationships to or from movies."""
    nodes, rels = _graph(spark, tables_dir)
    return graph.degree_above(nodes, rels, "ACTED_IN", "Person", "Movie", 3).select(
        "element_id", "name", F.col("degree").alias("acted_in")
    )


DEGREE_FILTER_SQL = f"""
SELECT n.element_id, n.name, l.acted_in FROM {NODES_SQL} n
JOIN (SELECT node_id, COUNT(*) AS acted_in FROM {_ACTING_LINKS_SQL} x WHERE node_id IS NOT NULL GROUP BY node_id) l
  ON l.node_id = n.element_id
WHERE n.label = 'Person' AND l.acted_in > 3
"""


def movie_cast_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: distinct actors, directors, producers, writers and reviewers."""
    nodes, rels = _graph(spark, tables_dir)
    return graph.cast_summary(nodes, rels)


MOVIE_CAST_SQL = f"""
WITH p AS (SELECT DISTINCT r.dst, r.type, r.src FROM {RELS_SQL} r
           JOIN {NODES_SQL} n ON n.element_id = r.src AND n.label = 'Person'
           WHERE r.type IN ('ACTED_IN', 'DIRECTED', 'PRODUCED', 'WROTE', 'REVIEWED'))
SELECT m.element_id AS movie_id, m.title,
       COUNT(*) FILTER (WHERE p.type = 'ACTED_IN') AS actors,
       COUNT(*) FILTER (WHERE p.type = 'DIRECTED') AS directors,
       COUNT(*) FILTER (WHERE p.type = 'PRODUCED') AS producers,
       COUNT(*) FILTER (WHERE p.type = 'WROTE') AS writers,
       COUNT(*) FILTER (WHERE p.type = 'REVIEWED') AS reviewers
FROM {NODES_SQL} m LEFT JOIN p ON p.dst = m.element_id
WHERE m.label = 'Movie'
GROUP BY m.element_id, m.title
"""


def steps_from_busiest_actor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many shared movies separate every person from the busiest actor."""
    nodes, rels = _graph(spark, tables_dir)
    return separation.steps_from_busiest(nodes, rels)


def acting_triangles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many partners each person acted with, and how many threes who all acted together."""
    nodes, rels = _graph(spark, tables_dir)
    return triangles.partners_and_triangles(nodes, rels)


ACTING_TRIANGLES_SQL = f"""
WITH r AS (SELECT DISTINCT p.element_id AS person, m.element_id AS movie FROM {RELS_SQL} r
           JOIN {NODES_SQL} p ON p.label = 'Person' AND p.element_id IN (r.src, r.dst)
           JOIN {NODES_SQL} m ON m.label = 'Movie' AND m.element_id IN (r.src, r.dst)
           WHERE r.type = 'ACTED_IN'),
     e AS (SELECT DISTINCT x.person AS a, y.person AS b FROM r x JOIN r y ON x.movie = y.movie AND x.person <> y.person),
     t AS (SELECT e.a, COUNT(*) // 2 AS triangles FROM e JOIN e f ON f.a = e.b JOIN e g ON g.a = f.b AND g.b = e.a GROUP BY e.a),
     d AS (SELECT a, COUNT(*) AS partners FROM e GROUP BY a)
SELECT n.element_id, n.name, COALESCE(d.partners, 0), COALESCE(t.triangles, 0)
FROM {NODES_SQL} n LEFT JOIN d ON d.a = n.element_id LEFT JOIN t ON t.a = n.element_id
WHERE n.label = 'Person'
"""
