"""Property-graph operations on a node table and a relationship table.

No pattern here is longer than two relationships, so every query is a few equi-joins
between relationships and nodes; no graph library is needed.  Node ids are
unique, so joining relationships to nodes never multiplies rows, and a hot node
(one movie with a large share of relationships) is handled by adaptive skew-join
splitting or a broadcast of the node side when it is small.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, functions as F

NODE_COLUMNS = ("element_id", "label", "title", "released", "tagline", "stars", "box_office", "name", "born")
RELATIONSHIP_COLUMNS = ("element_id", "src", "dst", "type", "roles")


class DanglingRelationship(ValueError):
    """A relationship to add names a node that does not exist."""


def split_export(export: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Nodes (kind 'node') and relationships (kind 'relationship') of an export."""
    nodes = export.where(F.col("kind") == "node").select(*NODE_COLUMNS)
    rels = export.where(F.col("kind") == "relationship").select(*RELATIONSHIP_COLUMNS)
    return nodes, rels


def classify_relationships(nodes: DataFrame, rels: DataFrame) -> DataFrame:
    """Each relationship with ``outcome``: 'kept' when both ends are nodes, else
    'dangling'."""
    ids = nodes.select("element_id").distinct()
    src = ids.select(F.col("element_id").alias("src"), F.lit(True).alias("_src_ok"))
    dst = ids.select(F.col("element_id").alias("dst"), F.lit(True).alias("_dst_ok"))
    both = F.coalesce(F.col("_src_ok"), F.lit(False)) & F.coalesce(F.col("_dst_ok"), F.lit(False))
    return (
        rels.join(src, "src", "left")
        .join(dst, "dst", "left")
        .withColumn("outcome", F.when(both, F.lit("kept")).otherwise(F.lit("dangling")))
        .drop("_src_ok", "_dst_ok")
    )


def create_nodes(nodes: DataFrame, new_nodes: DataFrame) -> DataFrame:
    """Add labelled nodes; properties not given are NULL and equal nodes stay apart."""
    return nodes.unionByName(new_nodes, allowMissingColumns=True)


def create_relationships(nodes: DataFrame, rels: DataFrame, new_rels: DataFrame) -> DataFrame:
    """Add typed, directed relationships; raises :class:`DanglingRelationship` (and
    adds nothing) when an end is not a node."""
    ends = new_rels.select(F.explode(F.array("src", "dst")).alias("element_id")).distinct()
    present = nodes.select("element_id").join(ends, "element_id", "left_semi")  # few, however many nodes there are
    missing = ends.join(present, "element_id", "left_anti")
    if not missing.isEmpty():
        raise DanglingRelationship("a relationship end is not a node; nothing added")
    return rels.unionByName(new_rels, allowMissingColumns=True)


def set_properties(nodes: DataFrame, condition: Column, props: Mapping[str, Column]) -> DataFrame:
    """Add or overwrite properties on the nodes matching ``condition``; a property new
    to the table starts as a NULL column.  A NULL condition matches nothing."""
    types = dict(nodes.dtypes)
    hit = F.coalesce(condition, F.lit(False))
    return nodes.withColumns(
        {
            name: F.when(hit, value.cast(types[name]) if name in types else value).otherwise(
                F.col(name) if name in types else F.lit(None)
            )
            for name, value in props.items()
        }
    )


def delete_relationships(nodes: DataFrame, rels: DataFrame, source: Column, rel_type: str) -> DataFrame:
    """Delete every relationship of ``rel_type`` whose source node matches ``source``;
    the nodes stay."""
    sources = nodes.where(source).select(F.col("element_id").alias("src"), F.lit(True).alias("_hit"))
    doomed = F.coalesce((F.col("type") == rel_type) & F.col("_hit"), F.lit(False))
    return rels.join(sources, "src", "left").where(~doomed).drop("_hit")


def nodes_with_label(nodes: DataFrame, label: str) -> DataFrame:
    return nodes.where(F.col("label") == label)


def neighbours(
    nodes: DataFrame, rels: DataFrame, source: Column, rel_type: str, target_label: str
) -> DataFrame:
    """One row per ``rel_type`` relationship from a node matching ``source`` to a node
    labelled ``target_label`` (direction matters; parallel relationships repeat)."""
    chosen = nodes.where(source).select(F.col("element_id").alias("src"))
    targets = nodes_with_label(nodes, target_label).select(
        F.col("element_id").alias("dst"), "title"
    )
    return (
        rels.where(F.col("type") == rel_type)
        .join(chosen, "src", "left_semi")
        .join(targets, "dst")
        .select("element_id", F.col("src").alias("person_id"), F.col("dst").alias("movie_id"), "title")
    )


def both_relations(nodes: DataFrame, rels: DataFrame, type_a: str, type_b: str, target_label: str) -> DataFrame:
    """Distinct (node, target) where the node has a ``type_a`` and a ``type_b``
    relationship to the same node labelled ``target_label``."""
    a = rels.where(F.col("type") == type_a).select("src", "dst").distinct()
    b = rels.where(F.col("type") == type_b).select("src", "dst").distinct()
    targets = nodes_with_label(nodes, target_label).select(F.col("element_id").alias("dst"), "title")
    return (
        a.join(b, ["src", "dst"], "left_semi")
        .join(targets, "dst")
        .select(F.col("src").alias("node_id"), F.col("dst").alias("movie_id"), "title")
    )


def undirected_links(
    nodes: DataFrame, rels: DataFrame, rel_type: str, label: str, other_label: str
) -> DataFrame:
    """For each ``rel_type`` relationship joining a ``label`` node and an
    ``other_label`` node in either direction, the ``label`` node's id (``node_id``).
    Parallel relationships give separate rows."""
    labels = nodes.where(F.col("label").isin(label, other_label)).select("element_id", "label")
    src_l = labels.select(F.col("element_id").alias("src"), F.col("label").alias("_src_label"))
    dst_l = labels.select(F.col("element_id").alias("dst"), F.col("label").alias("_dst_label"))
    linked = rels.where(F.col("type") == rel_type).join(src_l, "src").join(dst_l, "dst")
    node_id = (
        F.when((F.col("_src_label") == label) & (F.col("_dst_label") == other_label), F.col("src"))
        .when((F.col("_dst_label") == label) & (F.col("_src_label") == other_label), F.col("dst"))
    )
    return linked.select(node_id.alias("node_id")).where(F.col("node_id").isNotNull())


def without_relation(nodes: DataFrame, rels: DataFrame, rel_type: str, label: str, other_label: str) -> DataFrame:
    """``label`` nodes with no ``rel_type`` relationship to or from an
    ``other_label`` node."""
    linked = undirected_links(nodes, rels, rel_type, label, other_label).distinct()
    return nodes_with_label(nodes, label).join(
        linked.select(F.col("node_id").alias("element_id")), "element_id", "left_anti"
    )


def degree_above(
    nodes: DataFrame, rels: DataFrame, rel_type: str, label: str, other_label: str, more_than: int
) -> DataFrame:
    """``label`` nodes with more than ``more_than`` ``rel_type`` relationships to or
    from ``other_label`` nodes (relationships counted, not distinct neighbours)."""
    degrees = (
        undirected_links(nodes, rels, rel_type, label, other_label)
        .groupBy(F.col("node_id").alias("element_id"))
        .agg(F.count(F.lit(1)).alias("degree"))
        .where(F.col("degree") > more_than)
    )
    return nodes_with_label(nodes, label).join(degrees, "element_id")


# Relationship types counted per movie by the cast summary, with their output columns.
CAST_COLUMNS = {
    "ACTED_IN": "actors",
    "DIRECTED": "directors",
    "PRODUCED": "producers",
    "WROTE": "writers",
    "REVIEWED": "reviewers",
}


def cast_summary(nodes: DataFrame, rels: DataFrame, person_label: str = "Person", movie_label: str = "Movie") -> DataFrame:
    """Per movie node: how many distinct people have each relationship type to it.

    (movie, type, person) triples are made distinct first, which also collapses
    parallel relationships and combines map-side for a movie holding a large share
    of all relationships; each count is then a plain conditional count.
    """
    people = nodes_with_label(nodes, person_label).select(F.col("element_id").alias("src"))
    triples = (
        rels.where(F.col("type").isin(*CAST_COLUMNS))
        .join(people, "src", "left_semi")
        .select("dst", "type", "src")
        .distinct()
    )
    counts = triples.groupBy(F.col("dst").alias("movie_id")).agg(
        *[F.count_if(F.col("type") == t).alias(c) for t, c in CAST_COLUMNS.items()]
    )
    movies = nodes_with_label(nodes, movie_label).select(F.col("element_id").alias("movie_id"), "title")
    return movies.join(counts, "movie_id", "left").select(
        "movie_id", "title", *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in CAST_COLUMNS.values()]
    )
