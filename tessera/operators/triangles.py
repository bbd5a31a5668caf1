"""How closely people who act together are knit: partners and triangles of each person."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.operators.separation import roles_played
from tessera.session import fresh_dir
from tessera.sources.tables import write_table

#: A movie with more people is not spelt out as pairs.
LARGE_CAST = 500


def _circles(people: DataFrame) -> tuple[DataFrame, DataFrame]:
    """People who acted in exactly the same large casts form a circle, named by its array
    ``circle`` of movies.  Returns the pairs ``(circle, other, size)`` of circles that share a
    movie, each with itself too and with the other's size; and for two circles ``(circle,
    other)`` how many people, ``common``, are in circles near to both."""
    sizes = people.groupBy("circle").agg(F.count("*").alias("size"))
    movies = sizes.select("circle", "size", F.explode("circle").alias("movie"))
    near = movies.select("circle", "movie").join(movies.withColumnRenamed("circle", "other"), "movie").select("circle", "other", "size").distinct()
    near = write_table(near, fresh_dir(people.sparkSession, "circles"))
    ends = near.select(F.col("circle").alias("between"), F.col("other").alias("circle"))
    common = near.withColumnRenamed("other", "between").join(ends.withColumnRenamed("circle", "other"), "between")
    return near, write_table(common.groupBy("circle", "other").agg(F.sum("size").alias("common")), fresh_dir(people.sparkSession, "circles"))


def _closed_links(links: DataFrame) -> DataFrame:
    """``(id, triangles)``, to be summed: the triangles made of ``links(low, high, rank)``
    alone, in which every person has few higher ones."""
    above = links.groupBy("low").agg(F.array_sort(F.collect_list(F.struct("rank", "high"))).alias("above"))
    above = above.select("low", F.col("above.high").alias("above"))
    further = above.select("low", "above", F.posexplode("above").alias("place", "middle"))
    further = further.select("low", "middle", F.expr("slice(above, place + 2, size(above))").alias("further")).where(F.size("further") > 0)
    ends = above.select(F.col("low").alias("middle"), F.col("above").alias("linked"))
    closed = further.join(ends, "middle").select("low", "middle", F.array_intersect("further", "linked").alias("tops")).where(F.size("tops") > 0)
    two = closed.selectExpr("stack(2, low, size(tops), middle, size(tops)) as (id, triangles)")
    return two.unionByName(closed.select(F.explode("tops").alias("id"), F.lit(1).alias("triangles")))


def partners_and_triangles(nodes: DataFrame, rels: DataFrame, large_cast: int = LARGE_CAST) -> DataFrame:
    """Every Person node with ``partners``, the people who share a movie with them, and
    ``triangles``, the threes with them in which every two share one; 0 where none do.

    Casts of more than ``large_cast`` people are never turned into pairs.  Their people are
    counted by circles, those with the same large casts, of which there are few.  Only pairs
    that share no large cast are spelt out, as links.  A triangle has none to three links,
    and each of these four kinds is counted by itself.

    Links point from the less linked person to the more linked one; nobody then has more
    outgoing links than the square root of twice their number.
    """
    folder = fresh_dir(nodes.sparkSession, "triangles")
    played = write_table(roles_played(nodes, rels), f"{folder}/played")
    large = write_table(played.groupBy("movie").agg(F.count("*").alias("n")).where(F.col("n") > large_cast).select("movie"), f"{folder}/large")
    circles = played.join(large, "movie", "left_semi").groupBy("person").agg(F.array_sort(F.collect_list("movie")).alias("circle"))
    circles = write_table(circles, f"{folder}/circles")
    near, common = _circles(circles)

    cast = played.join(large, "movie", "left_anti").join(circles, "person", "left")
    one, other = (cast.select("movie", F.col("person").alias(end), F.col("circle").alias(f"{end}_circle")) for end in ("a", "b"))
    apart = ~F.coalesce(F.arrays_overlap("a_circle", "b_circle"), F.lit(False))
    pairs = write_table(one.join(other, "movie").where("a < b").where(apart).drop("movie").distinct(), f"{folder}/pairs")
    ends = pairs.selectExpr("stack(2, a, a_circle, b, b_circle, b, b_circle, a, a_circle) as (id, circle, other, other_circle)")
    linked = write_table(ends.groupBy("id").agg(F.count("*").alias("links")), f"{folder}/linked")

    # No link: all three are in circles near to each other.  Of the pairs of people near to a
    # person, those that hold the person or one person twice are taken off.
    inner = near.join(common, ["circle", "other"]).groupBy("circle").agg(F.sum("size").alias("near"), F.sum(F.expr("size * common")).alias("ways"))
    inner = inner.select("circle", (F.col("near") - 1).alias("partners"), F.expr("(ways - 3 * near + 2) div 2").alias("triangles"))

    # One link: the third person is in a circle near to both ends.
    in_circles = ends.where("circle is not null and other_circle is not null")
    sides = in_circles.join(common.withColumnRenamed("other", "other_circle"), ["circle", "other_circle"]).select("id", F.col("common").alias("triangles"))
    across = in_circles.where("id < other").groupBy("circle", "other_circle").agg(F.count("*").alias("triangles"))
    third, again = near.select("circle", F.col("other").alias("third")), near.select(F.col("circle").alias("other_circle"), F.col("other").alias("third"))
    across = across.join(third, "circle").join(again, ["other_circle", "third"]).select(F.col("third").alias("circle"), "triangles")

    # Two links: they meet in one person, and their other ends are in circles near to each other.
    met = ends.where("other_circle is not null").groupBy("id", F.col("other_circle").alias("circle")).agg(F.count("*").alias("n"))
    met = write_table(met, f"{folder}/met")
    reach = met.join(near.select("circle", "other"), "circle").select("id", F.col("other").alias("circle"), "n").groupBy("id", "circle").agg((F.sum("n") - 1).alias("others"))
    reach = write_table(reach.join(met, ["id", "circle"]), f"{folder}/reach")
    tips = reach.groupBy("id").agg(F.expr("sum(n * others) div 2").alias("triangles"))
    feet = ends.where("circle is not null").select(F.col("id").alias("foot"), F.col("other").alias("id"), "circle")
    feet = feet.join(reach, ["id", "circle"]).select(F.col("foot").alias("id"), F.col("others").alias("triangles"))

    # Three links.
    ranked = pairs.select("a", "b")
    for end in ("a", "b"):
        ranked = ranked.join(linked.select(F.col("id").alias(end), F.struct("links", "id").alias(f"{end}_rank")), end)
    links = ranked.select(F.least("a_rank", "b_rank").alias("low"), F.greatest("a_rank", "b_rank").alias("high"))
    links = links.select("low.id", "high.id", "high.links").toDF("low", "high", "rank")

    own = sides.unionByName(tips).unionByName(feet).unionByName(_closed_links(links)).groupBy("id").agg(F.sum("triangles").alias("own"))
    shared = inner.unionByName(across, allowMissingColumns=True).groupBy("circle").agg(F.sum("partners").alias("partners"), F.sum("triangles").alias("triangles"))
    shared = circles.join(shared, "circle").select(F.col("person").alias("id"), "partners", "triangles")
    everyone = nodes.where(F.col("label") == "Person").select(F.col("element_id").alias("id"), "name")
    everyone = everyone.join(shared, "id", "left").join(linked, "id", "left").join(own, "id", "left").fillna(0, ["partners", "triangles", "links", "own"])
    return everyone.select(F.col("id").alias("element_id"), "name", F.expr("partners + links").alias("partners"), F.expr("triangles + own").alias("triangles"))
