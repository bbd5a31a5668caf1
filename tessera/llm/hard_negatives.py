"""Find hard negatives: for a vector and one of its likest companions of the same label, rows
of other labels that are nearly as like.

Rows are dealt into blocks, and each block keeps one list of its rows for each dimension,
sorted by the component.  A search reads the lists from the end that the asking vector's sign
favours, scores each row that it meets in full, and stops once no row that it has not met can
score enough.  That bound is exact, so no result is missed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tessera.llm.integer_vectors import scaled_integers
from tessera.session import fresh_dir
from tessera.sources.tables import write_table

#: Rows in a block, and asking vectors that visit it together.
BLOCK = 16_384
LOT = 4_096


def threshold_search(
    rows: np.ndarray, order: np.ndarray, allowed: np.ndarray, asked: np.ndarray, windows: list[tuple[int, int]], k: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """For each window ``(low, high)``, the positions of the ``k`` allowed rows with the highest
    inner product with ``asked`` inside it, and all scores found.  Of equal scores the earlier
    row comes first.  ``order`` holds each dimension's rows by rising component."""
    count, depth, step = len(rows), 0, max(1, len(rows) // 64)
    falling = asked >= 0  # these lists are read from their end
    dims = np.arange(len(asked))
    scores, met = np.zeros(count, np.int64), np.zeros(count, bool)
    best = [np.zeros(0, np.int64)] * len(windows)
    open_ = list(range(len(windows)))
    while open_ and depth < count:
        reach = min(count, depth + step)
        seen = np.zeros(count, bool)
        seen[order[count - reach : count - depth, falling]] = True
        seen[order[depth:reach, ~falling]] = True
        new = np.flatnonzero(seen & ~met)
        met[new], scores[new] = True, rows[new] @ asked
        depth, step = reach, 2 * step
        new = new[allowed[new]]
        # No row still unmet has a larger component, seen from the asking vector, than these.
        edge = np.where(falling, order[count - depth], order[depth - 1])
        bound = int(rows[edge, dims] @ asked)
        for i in list(open_):
            low, high = windows[i]
            own = np.sort(np.append(best[i], new[(scores[new] >= low) & (scores[new] <= high)]))
            best[i] = own[np.argsort(-scores[own], kind="stable")[:k]]
            if bound < low or (len(best[i]) == k and bound < scores[best[i][-1]]):
                open_.remove(i)
    return best, scores


def _best_in_windows(rows: DataFrame, asked: DataFrame, same_label: bool, k: int) -> DataFrame:
    """``(asker, low, high, score, other)``: for each window of each asking vector the ``k``
    best of ``rows``, either of its own label without its own id, or of all other labels."""
    spark = rows.sparkSession
    keys = ["dims", "label"] if same_label else ["dims"]
    sizes = rows.groupBy(*keys).agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    lots = asked.groupBy(*keys).agg(F.ceil(F.count("*") / LOT).alias("lots"))
    sizes = write_table(sizes.join(lots, keys), fresh_dir(spark, "negatives"))
    held = rows.join(sizes, keys).withColumns(
        {"block": F.expr("pmod(xxhash64(node, 1), blocks)"), "lot": F.explode(F.expr("sequence(0, lots - 1)"))}
    )
    asked = asked.join(sizes, keys).withColumns(
        {"lot": F.expr("pmod(xxhash64(node, 2), lots)"), "block": F.explode(F.expr("sequence(0, blocks - 1)"))}
    )
    groups = [*keys, "block", "lot"]
    columns = [*groups, "id", "x", *([] if same_label else ["label"])]
    held = held.select(*[F.col(c).alias(c) for c in columns])  # both sides may come from one table
    asked = asked.select(*[F.col(c).alias(c) for c in columns], "node", "lows", "highs")

    def search(questions: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(questions) and len(block):
            block = block.sort_values("id", kind="stable", ignore_index=True)
            x, ids = np.stack(block["x"]).astype(np.int64), block["id"].to_numpy()
            order = np.argsort(x, axis=0, kind="stable")
            labels = None if same_label else block["label"].to_numpy()
            for q in questions.itertuples():
                allowed = ids != q.id if same_label else (ids != q.id) & (labels != q.label)
                windows = list(zip(q.lows, q.highs, strict=True))
                best, scores = threshold_search(x, order, allowed, np.asarray(q.x, np.int64), windows, k)
                for (low, high), own in zip(windows, best, strict=True):
                    found += [(q.node, low, high, int(scores[at]), ids[at]) for at in own]
        return pd.DataFrame(found, columns=["asker", "low", "high", "score", "other"])

    kind = rows.schema["id"].dataType.simpleString()
    found = asked.groupBy(*groups).cogroup(held.groupBy(*groups)).applyInPandas(search, f"asker long, low long, high long, score long, other {kind}")
    place = F.row_number().over(Window.partitionBy("asker", "low", "high").orderBy(F.desc("score"), "other"))
    return found.withColumn("rank", place).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: Column,
    positives: int = 5,
    negatives: int = 5,
    least: int = 80,
    most: int = 100,
    scale: int = 256,
    id: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
) -> DataFrame:
    """Hard negatives of each row for which ``anchors`` holds.

    Components c become ``floor(scale * c)``, and a row's score is its inner product with the
    anchor; of equal scores the smaller id comes first.  An anchor's positives are its
    ``positives`` best rows of the same label.  For each, the result has the ``negatives`` best
    rows of other labels whose score is ``least`` to ``most`` percent of the positive's:
    ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``.

    Rows with a null id or label, and vectors that are null, empty or hold a null or
    non-finite component, take no part.  Exact repeats of a row count once; rows that share an
    anchor's id but differ are never its positives or negatives.  Vectors of different lengths
    are never compared.  An empty table gives no rows.  Other columns are not read.

    Each anchor visits every block of the searched rows, so work grows with their product; a
    task holds one block and one lot of anchors, whatever the label's share of all rows.
    """
    spark = vectors.sparkSession
    kept = vectors.select(F.col(id).alias("id"), F.col(label).alias("label"), scaled_integers(F.col(vector), scale).alias("x"), anchors.alias("asks"))
    kept = kept.where("id is not null and label is not null and size(x) > 0").distinct()
    kept = kept.withColumns({"dims": F.size("x"), "node": F.xxhash64("id", "label", "x")})
    rows = write_table(kept, fresh_dir(spark, "negatives"))
    asked, rows = rows.where("asks"), rows.drop("asks")

    everything = {"lows": F.array(F.lit(-(1 << 63))), "highs": F.array(F.lit((1 << 63) - 1))}
    near = _best_in_windows(rows, asked.withColumns(everything), same_label=True, k=positives)
    near = near.select("asker", F.col("other").alias("positive_id"), F.col("score").alias("positive_score"))
    near = near.withColumns(
        {"low": F.expr(f"-floor(-positive_score * {least} / 100D)"), "high": F.expr(f"floor(positive_score * {most} / 100D)")}
    )
    near = write_table(near, fresh_dir(spark, "negatives"))
    windows = near.where("low <= high").groupBy("asker").agg(F.collect_set(F.struct("low", "high")).alias("w"))
    windows = windows.select(F.col("asker").alias("node"), F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))
    found = _best_in_windows(rows, asked.join(windows, "node"), same_label=False, k=negatives)
    found = found.join(near, ["asker", "low", "high"]).join(asked.select(F.col("node").alias("asker"), F.col("id").alias("anchor_id")), "asker")
    return found.select("anchor_id", "positive_id", "rank", F.col("other").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
