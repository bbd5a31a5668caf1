"""Link embeddings that point almost the same way, by search in pruned neighbour graphs.

Each vector is at home in the shard of its nearest centre and also goes to every other shard
that can hold a vector within the limit.  So a vector's links are all found in its own
shard.  Large shards are split into blocks, and each block is compared with each other.
Within a block, a greedy search walks to each vector in a flat graph, whose edges are pruned
so that they lead in different directions, and widens until nothing in range is left
unexpanded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F

from tessera.llm.components import connected_components
from tessera.session import fresh_dir, read_table
from tessera.sources.tables import write_table

#: Vectors for each sampled centre, centres at most, and about how many vectors of a shard make a block.
PER_CENTRE = 1000
MAX_CENTRES = 8192
BLOCK = 8192
_DEGREE = 12
_BREADTH = 12


def _unit(vectors: pd.Series) -> np.ndarray:
    found = np.stack([np.asarray(v, np.float64) for v in vectors])
    found /= np.abs(found).max(axis=1, keepdims=True)  # so that no square overflows
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def pruned_neighbours(units: np.ndarray, slack: float = 1.2) -> list[np.ndarray]:
    """For each vector, near ones none of which is much nearer to another chosen one."""
    chosen = []
    for start in range(0, len(units), 512):
        near = units[start : start + 512] @ units.T
        near[np.arange(len(near)), np.arange(start, start + len(near))] = -2
        count = min(4 * _DEGREE, len(units) - 1)
        if not count:
            return [np.zeros(0, np.int64)] * len(units)
        picked = np.argpartition(-near, count - 1, axis=1)[:, :count]
        for own, sims in zip(picked, np.take_along_axis(near, picked, axis=1), strict=True):
            own = own[np.argsort(-sims)]
            far, between, keep = 1 - np.sort(sims)[::-1], 1 - units[own] @ units[own].T, []
            open_ = np.ones(len(own), bool)
            while open_.any() and len(keep) < _DEGREE:
                i = int(np.argmax(open_))
                keep.append(i)
                open_ &= slack * between[i] > far
                open_[i] = False
            chosen.append(own[keep])
    return chosen


def search_in_range(units: np.ndarray, edges: np.ndarray, queries: np.ndarray, least: float) -> list[np.ndarray]:
    """For each vector of ``queries``, those of ``units`` with a cosine of ``least`` or more
    that a greedy walk from the medoid meets.  ``edges`` has a row of neighbours for each of
    ``units``, padded with -1."""
    medoid = int(np.argmax(units @ units.mean(axis=0)))
    found = []
    for start in range(0, len(queries), 256):
        wanted = queries[start : start + 256]
        rows = np.arange(len(wanted))
        seen = np.full((len(wanted), len(units) + 1), -2.0)  # the last column takes the padding
        seen[:, medoid] = wanted @ units[medoid]
        ahead = seen.copy()
        while len(rows):
            best = ahead[rows].argmax(axis=1)
            score = ahead[rows, best]
            better = (seen[rows] > score[:, None]).sum(axis=1)
            going = (score > -2) & ((better < _BREADTH) | (score >= least))
            rows, best = rows[going], best[going]
            if not len(rows):
                break
            ahead[rows, best] = -2
            near = edges[best]
            sims = np.einsum("qd,qkd->qk", wanted[rows], units[near])
            new = seen[rows[:, None], near] == -2
            at = np.broadcast_to(rows[:, None], near.shape)[new]
            seen[at, near[new]] = ahead[at, near[new]] = sims[new]
            seen[:, -1] = ahead[:, -1] = -2
        found += [np.flatnonzero(row >= least) for row in seen[:, :-1]]
    return found


def links_in_block(units: np.ndarray, queries: np.ndarray, least: float) -> list[np.ndarray]:
    """For each vector of ``queries``, those of ``units`` with a cosine of ``least`` or more.

    One query in 16 is compared with all.  If these have many links, or if the walks miss
    more than one of their links in 100, all queries are: a walk visits every link, so in a
    dense group it costs more than the comparison that it saves.
    """

    def compared(wanted: np.ndarray) -> list[np.ndarray]:
        return [np.flatnonzero(row >= least) for i in range(0, len(wanted), 256) for row in wanted[i : i + 256] @ units.T]

    audited = compared(queries[::16])
    true = sum(map(len, audited))
    if true * 64 <= len(audited) * len(units):
        near = pruned_neighbours(units)
        edges = np.full((len(units), max(1, *map(len, near))), -1)
        for i, own in enumerate(near):
            edges[i, : len(own)] = own
        found = search_in_range(units, edges, queries, least)
        if sum(map(len, found[::16])) >= 0.99 * true:
            return found
    return compared(queries)


def _joining_links(found: list[np.ndarray], size: int) -> Iterator[tuple[int, int]]:
    """Of all links between queries and the ``size`` vectors of a block, just enough to
    connect what they connect, as positions in the two."""
    group = np.arange(size)
    for query, own in enumerate(found):
        groups, first = np.unique(group[own], return_index=True)
        yield from ((query, other) for other in own[first].tolist())
        if len(groups) > 1:
            group[np.isin(group, groups)] = groups[0]


def _shards_in_reach(units: np.ndarray, centres: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centre, and which centres can be nearest to a vector linked
    with it.

    A linked vector is at most ``reach`` away.  If it is nearer to another centre, it lies
    beyond the plane halfway between the two centres, so that plane is within reach too.
    """
    near = units @ centres.T
    home = near.argmax(axis=1)
    reach = np.sqrt(max(0.0, 2 - 2 * least))
    apart = np.sqrt(np.maximum(0, 2 - 2 * (centres[home] @ centres.T)))
    return home, near[np.arange(len(near)), home][:, None] - near <= reach * apart + 1e-6


def _spread(centres: np.ndarray, least: float) -> np.ndarray:
    """The centres without those linked to an earlier one, so that a group of near copies
    has one centre, not one for each thousand copies."""
    open_, kept = np.ones(len(centres), bool), []
    while open_.any():
        kept.append(int(open_.argmax()))
        open_ &= centres @ centres[kept[-1]] < least
        open_[kept[-1]] = False
    return centres[kept]


def similar_vectors(vectors: DataFrame, least: float = 0.98, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is ``least`` or more.

    Returns for each row ``id``, ``n_links`` (other rows linked with it directly),
    ``component_id`` (the smallest id that links reach from it) and ``kept``, whether that
    is its own.  Rows with a null id or label, and vectors that are null, empty or zero or
    hold null or non-finite components, are linked with nothing.  Equal vectors count as
    one until the end, so large groups of copies cost one row.  Blocks return counts and
    the links that join groups, never all pairs of a group of near copies.

    No link is lost by the dealing to shards; see :func:`links_in_block` for the walks.  The
    fewer groups the vectors form, the more shards each one has to visit.
    """
    spark = vectors.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return write_table(df, fresh_dir(spark, "vectors"))

    rows = vectors.select(F.col(id).alias("vec"), F.col(label).alias("label"), F.col(vector).cast("array<double>").alias("v"))
    usable = F.col("vec").isNotNull() & F.col("label").isNotNull() & F.exists("v", lambda x: x != 0)
    usable &= F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    valid = rows.where(F.coalesce(usable, F.lit(False)))
    distinct = valid.groupBy("label", "v").agg(F.min("vec").alias("first"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("node", F.xxhash64("label", "v")))  # ids may repeat with other vectors

    sample = distinct.where(F.expr(f"pmod(node, {PER_CENTRE}) = 0")).orderBy("node").limit(MAX_CENTRES)
    centres: dict[tuple, list] = {}
    for row in sample.select("label", "v").collect():  # at most MAX_CENTRES rows
        centres.setdefault((row["label"], len(row["v"])), []).append(row["v"])
    centres = {k: _spread(_unit(pd.Series(v)), least) for k, v in centres.items()}

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch["dims"] = batch["v"].map(len)
            for key, part in batch.groupby(["label", "dims"]):
                own = centres.get(key)
                if own is None:
                    yield part.assign(shard=0, home=True)
                    continue
                for start in range(0, len(part), 1024):
                    some = part.iloc[start : start + 1024]
                    home, visits = _shards_in_reach(_unit(some["v"]), own, least)
                    row, shard = np.nonzero(visits)
                    for i in range(0, len(row), 10_000):
                        at, to = row[i : i + 10_000], shard[i : i + 10_000]
                        yield some.iloc[at].assign(shard=to, home=home[at] == to)

    kind = distinct.schema["label"].dataType.simpleString()
    columns = f"label {kind}, node long, v array<double>, copies long, dims int, shard int, home boolean"
    shards = stored(distinct.select("label", "node", "v", "copies").mapInPandas(deal, columns))

    # A task compares one block of a shard's own vectors with one block of all that it holds.
    key = ["label", "dims", "shard"]
    sizes = shards.groupBy(key).agg(F.ceil(F.count_if("home") / BLOCK).alias("askers"), F.ceil(F.count("*") / BLOCK).alias("holders"))
    placed = shards.join(stored(sizes.where("askers > 0")), key)
    placed = placed.withColumns({"asks": F.expr("if(home, pmod(xxhash64(node, 1), askers), -1)"), "held": F.expr("pmod(xxhash64(node, 2), holders)")})
    tasks = F.expr("""array_union(
        transform(sequence(0, askers - 1), i -> struct(i as asker, held as holder)),
        if(home, transform(sequence(0, holders - 1), j -> struct(asks as asker, j as holder)), array()))""")
    placed = placed.select(*key, "node", "v", "copies", "asks", "held", F.inline(tasks))

    def link(part: pd.DataFrame) -> pd.DataFrame:
        asks, held = (np.flatnonzero(part[x] == part[y]) for x, y in (("asks", "asker"), ("held", "holder")))
        if not len(asks) or not len(held):
            return pd.DataFrame({"a": [], "b": [], "n": []})
        nodes, copies, units = part["node"].to_numpy(), part["copies"].to_numpy(), _unit(part["v"])
        found = links_in_block(units[held], units[asks], least)
        others = [int(copies[held[own]][nodes[held[own]] != node].sum()) for node, own in zip(nodes[asks], found, strict=True)]
        joins = np.array([*_joining_links(found, len(held))], int).reshape(-1, 2)
        a, b = nodes[asks[joins[:, 0]]], nodes[held[joins[:, 1]]]
        return pd.DataFrame({"a": np.append(nodes[asks], a), "b": np.append(nodes[asks], b), "n": np.append(others, 0 * a)})

    links = stored(placed.groupBy(*key, "asker", "holder").applyInPandas(link, "a long, b long, n long"))
    reached = links.groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    joins = links.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    named = distinct.join(reached, "node", "left").join(connected_components(joins), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = named.join(named.groupBy("component").agg(F.min("first").alias("smallest")), "component")
    named = named.select(F.col("label").alias("of"), F.col("v").alias("w"), (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n"), F.col("smallest").alias("c"))
    linked = valid.join(named, F.expr("label = of and v = w")).select("vec", "n", "c")
    rest = rows.where(~F.coalesce(usable, F.lit(False))).select("vec", F.lit(0).cast("long").alias("n"), F.col("vec").alias("c"))
    return linked.unionByName(rest).select(F.col("vec").alias(id), F.col("n").alias("n_links"), F.col("c").alias("component_id"), F.expr("vec <=> c").alias("kept"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and components of all embeddings of equal label."""
    return similar_vectors(read_table(spark, tables_dir, "embeddings"))
