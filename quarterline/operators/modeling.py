"""Outperformance classifiers on MLlib: training, scoring, importances, folds and sweeps.

Training frames are materialised once with ``checkpoint()`` in the shared
checkpoint folder, so the many passes a forest makes do not re-run the
feature plan and a lost executor does not restart it.  Rows are
hash-partitioned on their key and sorted within partitions before fitting,
which makes a seeded fit reproducible whatever the upstream partitioning.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarterline.operators.deep_forest import DeepForest
from quarterline.session import materialize as store, work_dir

SEED = 137
MAX_DEPTH = 30  # deepest tree MLlib grows; stands in for "unlimited"
DEEP = 15  # beyond this depth node ids are cached on the executors
SHALLOW = 10  # up to this depth MLlib grows the trees and the driver holds them: at most 2,047 nodes each


#: Partitions of every fit's input.  A seeded forest depends on them, so the number is part of a model's settings
#: and never follows the cluster or the data; raise it for very large training sets.
PARTITIONS = 16


def stable(df: DataFrame, keys=("source_key", "date"), partitions: int = PARTITIONS) -> DataFrame:
    """Partitioning and row order that depend on the rows and ``partitions`` alone, for seeded fits."""
    return df.repartition(int(partitions), *keys).sortWithinPartitions(*keys)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and continue from the stored copy."""
    return store(df)


def assemble(df: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def depth_limit(max_depth: float | None) -> int:
    return MAX_DEPTH if max_depth is None or math.isnan(max_depth) else min(int(max_depth), MAX_DEPTH)


def forest(trees: int = 100, max_depth: int | None = None, min_leaf: float = 1.0, seed: int = SEED,
           max_bins: int = 64, label: str = "label_d", features: str = "features") -> RandomForestClassifier:
    """A random forest with square-root feature sampling and bootstrap rows.

    ``min_leaf`` >= 1 is a row count per leaf, below 1 a fraction of the
    training weight.  MLlib caps depth at 30.
    For trees deeper than 15 levels node ids are cached on the executors
    (checkpointed every 10 levels) instead of shipping every tree to every
    task; up to 1 GB of split statistics are gathered per pass.
    """
    depth = depth_limit(max_depth)
    rf = RandomForestClassifier(
        labelCol=label, featuresCol=features, numTrees=int(trees), maxDepth=depth, maxBins=max_bins,
        featureSubsetStrategy="sqrt", seed=int(seed), subsamplingRate=1.0, bootstrap=True,
        cacheNodeIds=depth > DEEP, maxMemoryInMB=1024, checkpointInterval=10,
    )
    if min_leaf is not None and min_leaf < 1:
        rf = rf.setMinWeightFractionPerNode(float(min_leaf))
    else:
        rf = rf.setMinInstancesPerNode(int(min_leaf or 1))
    return rf


def prepare(df: DataFrame, features: list[str], label: str = "label") -> DataFrame:
    return assemble(df, features).withColumn("label_d", F.col(label).cast("double"))


def train_forest(train: DataFrame, features: list[str], trees: int = 100, max_depth: int | None = None,
                 min_leaf: float = 1.0, seed: int = SEED, label: str = "label", partitions: int = PARTITIONS, min_split: int = 2):
    """Fit a forest on ``train`` (already materialised or small) and return the model.

    The nodes of deep trees grow with the rows, so such a forest stays on the executors; MLlib would hold it in the driver.
    """
    depth = depth_limit(max_depth)
    if depth > SHALLOW:
        return DeepForest.fit(train, features, int(trees), depth, min_leaf or 1, min_split, seed, label)
    return train_in_driver(train, features, trees, depth, min_leaf, seed, label, partitions, min_split)


def train_in_driver(train: DataFrame, features: list[str], trees: int, max_depth: int, min_leaf: float = 1.0, seed: int = SEED,
                    label: str = "label", partitions: int = PARTITIONS, min_split: int = 2) -> RandomForestClassificationModel:
    """Fit a forest with MLlib, which holds all nodes in the driver."""
    data = prepare(stable(train, partitions=partitions), features, label)
    return with_min_split(forest(trees, max_depth, min_leaf, seed).fit(data), min_split)


def with_min_split(model: RandomForestClassificationModel, min_split: int) -> RandomForestClassificationModel:
    """The forest that grows when nodes of fewer than ``min_split`` rows are not split.

    MLlib has no such setting, but a node's split does not depend on what happens
    below it.  So the model is saved, its small split nodes become leaves in the
    node table, and it is loaded again.
    """
    if min_split <= 2 * max(1, model.getMinInstancesPerNode()):
        return model  # both sides of any split hold enough rows already
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()
    folder = work_dir(spark, "min_split")
    for name in ("grown", "cut"):
        model.save(f"{folder}/{name}")
    nodes = spark.read.parquet(f"{folder}/grown/data")
    node = F.col("nodeData")
    leaf = node.withField("leftChild", F.lit(-1)).withField("rightChild", F.lit(-1)).withField("gain", F.lit(-1.0)).withField(
        "split", F.struct(F.lit(-1).alias("featureIndex"), F.array().cast("array<double>").alias("leftCategoriesOrThreshold"),
                          F.lit(-1).alias("numCategories")))
    nodes.withColumn("nodeData", F.when(node["rawCount"] < min_split, leaf).otherwise(node)).write.mode("overwrite").parquet(f"{folder}/cut/data")
    return RandomForestClassificationModel.load(f"{folder}/cut")


def score(model, df: DataFrame, features: list[str]) -> DataFrame:
    """Adds prediction (probability_true > 0.5), probability_true and probability_false."""
    if isinstance(model, DeepForest):
        return model.score(df).withColumns({"probability_false": 1 - F.col("probability_true"), "prediction": F.col("probability_true") > 0.5})
    scored = model.transform(assemble(df, features))
    p = vector_to_array("probability")
    out = scored.withColumns({"probability_false": p[0], "probability_true": p[1]})
    out = out.withColumn("prediction", F.col("probability_true") > F.lit(0.5))
    return out.drop("features", "rawPrediction", "probability")


def fit_many(tasks, workers: int = 4):
    """Run independent fitting tasks concurrently from driver threads.

    Each forest fit is a chain of small Spark jobs, one per tree level;
    submitting several chains at once keeps the cluster busy between levels.
    Results come back in task order.
    """
    from concurrent.futures import ThreadPoolExecutor

    tasks = list(tasks)
    if len(tasks) <= 1 or workers <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=min(workers, len(tasks))) as pool:
        return list(pool.map(lambda t: t(), tasks))


def impurity_importance(model, features: list[str]) -> list[tuple[str, float]]:
    """(feature, normalised impurity decrease) pairs from the fitted model's metadata."""
    imp = model.featureImportances.toArray()
    return [(f, float(imp[i])) for i, f in enumerate(features)]


def top_features(importances: list[tuple[str, float]], k: int) -> list[str]:
    """The k most important features, largest first (ties by name)."""
    return [f for f, _ in sorted(importances, key=lambda x: (-x[1], x[0]))[:k]]


def ranked_importance(spark, model, features: list[str]) -> DataFrame:
    """Importance per feature and rank (1 = largest; ties by feature name)."""
    rows = impurity_importance(model, features)
    df = spark.createDataFrame(rows, "feature string, importance double")
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.withColumn("rank", F.row_number().over(w).cast("int"))


def accuracy(df: DataFrame, label: str = "label", pred: str = "prediction"):
    return F.avg((F.col(label) == F.col(pred)).cast("double"))


def ordered_positions(df: DataFrame, part: list[str], first: str, rest: list[str], out: str = "pos") -> DataFrame:
    """0-based position of each row within ``part`` in (first, *rest) order.

    Per-(part, first) counts give each ``first`` value an offset, and only rows
    sharing a ``first`` value are ranked together, so no window spans a whole
    class.
    """
    counts = df.groupBy(*part, first).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*part).orderBy(first).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    rank = F.row_number().over(Window.partitionBy(*part, first).orderBy(*rest)) - 1
    return df.join(offsets, [*part, first], "left").withColumn(out, F.col("_off") + rank).drop("_off")


def stratified_folds(df: DataFrame, k: int = 5, label: str = "label", order=("date", "source_key")) -> DataFrame:
    """Unshuffled stratified k-fold assignment (adds ``fold``).

    Classes are taken in ascending order (false, true) and laid end to end; a
    class's share of fold i is how many positions of that stretch are
    congruent to i modulo k.  Within a class, consecutive rows fill fold 0
    first, then fold 1, and so on, so fold sizes differ by at most one per
    class.
    """
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}
    start, bounds = 0, {}
    for cls in sorted(counts):
        n = counts[cls]
        alloc = [len(range((i - start) % k + start, start + n, k)) if n else 0 for i in range(k)]
        edges, acc = [], 0
        for a in alloc:
            acc += a
            edges.append(acc)
        bounds[cls] = edges
        start += n
    pos = ordered_positions(df, [label], order[0], list(order[1:]))
    fold = F.lit(None).cast("int")
    for cls, edges in bounds.items():
        expr = F.lit(k - 1)
        for i in reversed(range(k - 1)):
            expr = F.when(F.col("pos") < F.lit(edges[i]), F.lit(i)).otherwise(expr)
        fold = F.when(F.col(label) == F.lit(cls), expr).otherwise(fold)
    return pos.withColumn("fold", fold.cast("int")).drop("pos")


def _hash_rank(copies: DataFrame, draw: str, rank: str, keys) -> DataFrame:
    """Position of each row in its copy by a random 64-bit ``draw``, as ``rank``.

    Rows are ordered within 256 ranges of the draw and offset by the rows of the
    ranges before, so no task orders a whole copy.
    """
    ranged = copies.withColumn("_range", F.shiftrightunsigned(draw, 56))
    before = Window.partitionBy("pf", "rep").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranged.groupBy("pf", "rep", "_range").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    within = F.row_number().over(Window.partitionBy("pf", "rep", "_range").orderBy(draw, *keys))
    return ranged.withColumn(rank, within).join(offsets, ["pf", "rep", "_range"]).withColumn(
        rank, F.col(rank) + F.col("_before")).drop("_range", "_before")


def permuted_copies(test: DataFrame, features: list[str], repeats: int = 5, seed: int = SEED,
                    keys=("source_key", "date")) -> DataFrame:
    """One copy of the test rows per (feature, repeat) with that feature's values permuted.

    Rows are put in two random orders, and each takes the value of the row with
    the same rank in the other: one permutation of the whole copy at any size.
    """
    pairs = F.array(*[F.struct(F.lit(f).alias("pf"), F.lit(r).alias("rep")) for f in features for r in range(repeats)])
    copies = test.select("*", F.inline(pairs))
    for i in (1, 2):
        draw = F.xxhash64(F.lit(seed + i - 1), F.col("pf"), F.col("rep"), *[F.col(c) for c in keys])
        copies = copies.withColumn(f"_h{i}", draw)
    copies = _hash_rank(_hash_rank(copies, "_h1", "_r1", keys), "_h2", "_r2", keys)
    value = F.coalesce(*[F.when(F.col("pf") == F.lit(f), F.col(f).cast("double")) for f in features])
    donors = copies.select("pf", "rep", F.col("_r2").alias("_r1"), value.alias("_v"))
    joined = copies.join(donors, ["pf", "rep", "_r1"], "inner")
    return joined.withColumns(
        {f: F.when(F.col("pf") == F.lit(f), F.col("_v")).otherwise(F.col(f).cast("double")) for f in features}
    ).drop("_h1", "_h2", "_r1", "_r2", "_v")


def tree_nodes(spark, model_path: str) -> DataFrame:
    """Node table of a saved forest: one row per (tree, node) with its children and split."""
    data = spark.read.parquet(f"{model_path}/data")
    return data.select(
        F.col("treeID").alias("tree"), F.col("nodeData.id").alias("node"),
        F.col("nodeData.leftChild").alias("left"), F.col("nodeData.rightChild").alias("right"),
        F.col("nodeData.split.featureIndex").alias("feature_index"),
        F.col("nodeData.split.leftCategoriesOrThreshold").alias("thresholds"),
        F.col("nodeData.impurityStats").alias("stats"),
        F.col("nodeData.rawCount").alias("n_rows"),
        F.col("nodeData.gain").alias("gain"),
    )


def tree_summary(spark, model_path: str, features: list[str], trees: int = 10, depth: int = 2) -> DataFrame:
    """Nodes of the top ``depth`` levels of the first ``trees`` trees: split, threshold and class shares.

    Depth is found by joining each level's children to the next level, which
    reads only the saved node table.
    """
    return top_levels(tree_nodes(spark, model_path), features, trees, depth)


def top_levels(nodes: DataFrame, features: list[str], trees: int = 10, depth: int = 2) -> DataFrame:
    """``tree_summary`` of a node table."""
    nodes = nodes.where(F.col("tree") < trees)
    level = nodes.where(F.col("node") == 0).withColumn("depth", F.lit(0)).withColumn("side", F.lit("root"))
    levels = [level]
    for d in range(1, depth + 1):
        kids = levels[-1].select("tree", F.explode(F.array(
            F.struct(F.col("left").alias("node"), F.lit("left").alias("side")),
            F.struct(F.col("right").alias("node"), F.lit("right").alias("side")),
        )).alias("c")).select("tree", "c.node", "c.side").where(F.col("node") >= 0)
        nxt = kids.join(nodes, ["tree", "node"], "inner").withColumn("depth", F.lit(d))
        levels.append(nxt)
    out = levels[0]
    for lv in levels[1:]:
        out = out.unionByName(lv)
    names = F.array(*[F.lit(f) for f in features])
    total = F.aggregate("stats", F.lit(0.0), lambda a, x: a + x)
    is_leaf = F.col("left") < 0
    return out.select(
        "tree", "depth", "node", "side",
        F.when(is_leaf, F.lit(None)).otherwise(F.element_at(names, F.col("feature_index") + 1)).alias("feature"),
        F.when(is_leaf, F.lit(None)).otherwise(F.col("thresholds")[0]).alias("threshold"),
        "n_rows",
        F.when(total > 0, F.col("stats")[0] / total).alias("share_false"),
        F.when(total > 0, F.col("stats")[1] / total).alias("share_true"),
        is_leaf.alias("is_leaf"),
    )
