"""Read a fitted forest's trees and score the smaller forests that they contain.

A node's split does not depend on what is grown below it, nor a tree on those grown
after it.  So one deep forest with many trees holds every shallower one with fewer
trees and a larger minimum split size, and one walk down its trees scores them all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterline.operators.deep_forest import DeepForest, binned, descend
from quarterline.operators.modeling import tree_nodes

#: Rows that walk down the trees together.
CHUNK = 1024
#: Trees, and about as many rows, that one task takes from a forest that the executors keep.
TREES_TOGETHER, ROWS_TOGETHER = 25, 500_000


class Setting(NamedTuple):
    """The part of a forest that counts: levels below the root, rows that a split needs, and trees."""

    max_depth: int
    min_split: int
    trees: int


class Trees:
    """The nodes of all trees one after another, as arrays; ``roots`` has where each tree starts.

    The size is bounded by the forest's settings: its trees times the nodes of a full tree.
    """

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.sort_values(["tree", "node"], ignore_index=True)
        self.roots = np.flatnonzero(nodes["node"].to_numpy() == 0)
        start = self.roots[nodes["tree"].rank(method="dense").astype(int) - 1]
        self.left = np.where(nodes["left"] < 0, -1, nodes["left"] + start)
        self.right = np.where(nodes["right"] < 0, -1, nodes["right"] + start)
        self.feature = np.maximum(nodes["feature_index"].to_numpy(), 0)
        self.threshold = nodes["threshold"].to_numpy(float)
        self.rows = nodes["n_rows"].to_numpy()
        self.share = nodes["share_true"].to_numpy(float)

    @classmethod
    def load(cls, spark: SparkSession, model_path: str) -> Trees:
        """The trees of a forest saved with ``model.save``."""
        stats = F.col("stats")
        return cls(tree_nodes(spark, model_path).select(
            "tree", "node", "left", "right", "feature_index", F.get("thresholds", F.lit(0)).alias("threshold"), "n_rows",
            F.try_divide(F.coalesce(F.get(stats, F.lit(1)), F.lit(0.0)), F.aggregate(stats, F.lit(0.0), lambda a, x: a + x)).alias("share_true"),
        ).toPandas())

    def probabilities(self, x: np.ndarray, settings: Sequence[Setting]) -> np.ndarray:
        """Probability of the true class, one row per row of ``x`` and one column per setting."""
        out = np.empty((len(x), len(settings)))
        for start in range(0, len(x), CHUNK):
            out[start:start + CHUNK] = self._walk(x[start:start + CHUNK], settings)
        return out

    def _walk(self, x: np.ndarray, settings: Sequence[Setting]) -> np.ndarray:
        row = np.arange(len(x))[:, None]
        node = np.tile(self.roots, (len(x), 1))
        cuts = {s[:2]: (np.ones(node.shape, bool), self.share[node]) for s in settings}
        level = 0
        while any(down.any() for down, _ in cuts.values()):
            share, split, rows = self.share[node], self.left[node] >= 0, self.rows[node]
            for (depth, least), (down, reached) in cuts.items():
                np.copyto(reached, share, where=down)
                down &= split & (rows >= least) & (level < depth)
            below = x[row, self.feature[node]] <= self.threshold[node]
            node = np.where(split, np.where(below, self.left[node], self.right[node]), node)
            level += 1
        voting = ~np.isnan(self.share[self.roots])  # a tree that drew no rows has no vote
        return np.stack([cuts[s[:2]][1][:, :s.trees][:, voting[:s.trees]].mean(1) for s in settings], axis=1)


def count_correct(rows: DataFrame, trees: Trees, features: Sequence[str], settings: Sequence[Setting], label: str = "label") -> dict[Setting, tuple[int, int]]:
    """Rows, and rows predicted as labelled, under each setting."""
    shared = rows.sparkSession.sparkContext.broadcast(trees)
    names, settings = list(features), list(settings)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            said = shared.value.probabilities(batch[names].to_numpy(float), settings) > 0.5
            yield pd.DataFrame({"setting": range(len(settings)), "n": len(batch), "correct": (said == batch[[label]].to_numpy(bool)).sum(0)})

    counts = rows.select(*names, label).mapInPandas(run, "setting int, n long, correct long")
    return {settings[r[0]]: (r[1], r[2]) for r in counts.groupBy("setting").agg(F.sum("n"), F.sum("correct")).collect()}


def whole_trees(top: pd.DataFrame, branches: pd.DataFrame) -> dict[str, np.ndarray]:
    """The tops and the branches below them as one table of nodes, in which tree ``i`` starts at node ``i``."""
    columns = ["feature", "cut", "left", "n_false", "n_true"]
    parts, starts, size = [[top[c].to_numpy() for c in columns]], [], len(top)
    for branch in branches[columns].itertuples(index=False):
        parts.append([branch.feature, branch.cut, np.where(branch.left >= 0, branch.left + size, -1), branch.n_false, branch.n_true])
        starts.append(size)
        size += len(branch.left)
    nodes = {c: np.concatenate(values) for c, values in zip(columns, zip(*parts))}
    for values in nodes.values():
        values[branches["cell"].to_numpy()] = values[starts]
    return nodes


def shares_when_cut(nodes: dict[str, np.ndarray], root: int, cuts: Sequence[tuple[int, int]]) -> np.ndarray:
    """Share of true rows where a row that reaches a node has stopped, by node and by (levels, rows that a split needs)."""
    left, n = nodes["left"], nodes["n_false"] + nodes["n_true"]
    depths, least = np.array(cuts).T
    share = nodes["n_true"] / np.maximum(n, 1)
    reached, going = np.repeat(share[:, None], len(cuts), axis=1), np.ones((len(n), len(cuts)), bool)
    level, depth = np.array([root]), 0
    while len(level := level[left[level] >= 0]):
        on = going[level] & (n[level, None] >= least) & (depth < depths)
        for child in (left[level], left[level] + 1):
            going[child], reached[child] = on, np.where(on, share[child, None], reached[level])
        level, depth = np.concatenate([left[level], left[level] + 1]), depth + 1
    return reached


def count_correct_on_executors(rows: DataFrame, forest: DeepForest, settings: Sequence[Setting], label: str = "label") -> dict[Setting, tuple[int, int]]:
    """``count_correct`` for a forest that the executors keep, whose depth is limited so that a task can hold some whole trees.

    A task lets a part of the rows vote by some of the trees; the votes on a row are then added up.
    """
    settings, top, thresholds = list(settings), forest.top, forest.thresholds
    cuts = sorted({s[:2] for s in settings})
    step = math.gcd(TREES_TOGETHER, *(s.trees for s in settings))
    firsts = range(0, max(s.trees for s in settings), step)
    parts = 1 + rows.count() // ROWS_TOGETHER

    def send(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"block": batch["block"].iloc[:1], "bins": binned(batch.iloc[:, 2:].to_numpy(float), thresholds).tobytes(),
                                    "labels": batch["label"].to_numpy(np.uint8).tobytes()})

    def vote(sent: pd.DataFrame, branches: pd.DataFrame) -> pd.DataFrame:
        bins = np.frombuffer(b"".join(sent["bins"]), np.uint8).reshape(-1, len(thresholds))
        total = np.zeros((len(bins), len(cuts)))
        for tree, grown in branches.groupby("tree"):
            nodes = whole_trees(top, grown)
            total += shares_when_cut(nodes, tree, cuts)[descend(bins, np.full(len(bins), tree), nodes["feature"], nodes["cut"], nodes["left"])]
        ends = sent["labels"].map(len).cumsum().to_numpy(int)
        return sent[["block", "first", "labels"]].assign(voters=branches["tree"].nunique(), shares=[total[a:b].tobytes() for a, b in zip([0, *ends], ends)])

    def count(votes: pd.DataFrame) -> pd.DataFrame:
        votes = votes.sort_values("first")
        is_true = np.frombuffer(votes["labels"].iloc[0], np.uint8) == 1
        voters = np.maximum(votes["voters"].cumsum().to_numpy(), 1)  # a tree that drew no rows has no vote
        total = np.cumsum([np.frombuffer(s).reshape(len(is_true), -1) for s in votes["shares"]], axis=0) / voters[:, None, None]
        correct = [((total[s.trees // step - 1, :, cuts.index(s[:2])] > 0.5) == is_true).sum() for s in settings]
        return pd.DataFrame({"setting": range(len(settings)), "n": len(is_true), "correct": correct})

    values = [F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(forest.features)]
    sent = rows.select(F.monotonically_increasing_id().alias("block"), F.col(label).cast("int").alias("label"), *values).mapInPandas(
        send, "block long, bins binary, labels binary")
    sent = sent.select("*", F.pmod(F.xxhash64("block"), F.lit(parts)).cast("int").alias("part"), F.explode(F.lit(list(firsts))).alias("first"))
    trees = forest.branches.select("*", (F.col("tree") - F.col("tree") % step).alias("first"), F.explode(F.lit(list(range(parts)))).alias("part"))
    dealt = [df.repartition(len(firsts) * parts, "first", "part").groupBy("first", "part") for df in (sent, trees.where(F.col("first").isin(*firsts)))]
    votes = dealt[0].cogroup(dealt[1]).applyInPandas(vote, "block long, first int, labels binary, voters int, shares binary")
    counts = votes.groupBy("block").applyInPandas(count, "setting int, n long, correct long")
    return {settings[r[0]]: (r[1], r[2]) for r in counts.groupBy("setting").agg(F.sum("n"), F.sum("correct")).collect()}


def score_with_own_forest(rows: DataFrame, forests: dict[str, Trees], features: Sequence[str], setting: Setting, key: str = "quarter") -> DataFrame:
    """Adds ``probability_true`` and ``prediction`` by the forest that ``key`` names; other rows go.

    All forests are sent to every task: few and shallow ones, as their settings say.
    """
    shared = rows.sparkSession.sparkContext.broadcast(forests)
    names = list(features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, part in batch.groupby(key):
                chance = shared.value[name].probabilities(part[names].to_numpy(float), [setting])[:, 0]
                yield part.assign(probability_true=chance, prediction=chance > 0.5)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.where(F.col(key).isin(list(forests))).mapInPandas(run, f"{schema}, probability_true double, prediction boolean")
