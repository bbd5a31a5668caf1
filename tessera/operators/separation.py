"""Shortest chains between people who acted together, found round by round."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tessera.session import fresh_dir
from tessera.sources.tables import write_table


def roles_played(nodes: DataFrame, rels: DataFrame, type: str = "ACTED_IN") -> DataFrame:
    """The distinct pairs ``(person, movie)`` that a relationship joins in either direction."""
    ends = rels.where(F.col("type") == type)
    ends = ends.selectExpr("stack(2, src, dst, dst, src) as (person, movie)")
    people, movies = (nodes.where(F.col("label") == label).select(F.col("element_id").alias(name)) for label, name in (("Person", "person"), ("Movie", "movie")))
    return ends.join(people, "person", "left_semi").join(movies, "movie", "left_semi").distinct()


def steps_from_busiest(nodes: DataFrame, rels: DataFrame) -> DataFrame:
    """Every Person node with ``steps``, the fewest shared movies that link it to the person
    who acted in the most movies (the smallest id on a tie); null where no chain leads.

    Each round goes from the people reached last to their movies and on to these movies'
    people, so a cast is never turned into pairs, and a movie's large cast is read once.
    Movies and people met again can only stem from the round before, so a round compares
    itself with that one alone.  Every round is written: plans stay short however long the
    chains are, and a lost executor costs one round at most.
    """
    spark = nodes.sparkSession
    folder = fresh_dir(spark, "separation")
    people = nodes.where(F.col("label") == "Person").select("element_id", "name")
    played = write_table(roles_played(nodes, rels), f"{folder}/played")
    movies_each = played.groupBy(F.col("person").alias("element_id")).agg(F.count("*").alias("movies"))
    start = people.join(movies_each, "element_id", "left").orderBy(F.desc(F.coalesce("movies", F.lit(0))), "element_id").limit(1)
    reached = write_table(start.select(F.col("element_id").alias("person"), F.lit(0).alias("steps")), f"{folder}/steps-0")
    levels, seen = [f"{folder}/steps-0"], spark.createDataFrame([], "movie bigint")
    while not reached.isEmpty():
        step = len(levels)
        movies = played.join(reached, "person", "left_semi").select("movie").distinct().join(seen, "movie", "left_anti")
        seen = write_table(movies, f"{folder}/movies-{step}")
        further = played.join(seen, "movie", "left_semi").select("person").distinct().join(reached, "person", "left_anti")
        levels.append(f"{folder}/steps-{step}")
        reached = write_table(further.withColumn("steps", F.lit(step)), levels[-1])
    steps = spark.read.schema(reached.schema).parquet(*levels).withColumnRenamed("person", "element_id")
    return people.join(steps, "element_id", "left")
