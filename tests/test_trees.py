"""Forests read off a larger one score like forests that were cut back."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarterline.operators import modeling as ML
from quarterline.operators.trees import Setting, Trees, count_correct

FEATS = ["a", "b", "c"]


@pytest.fixture(scope="module")
def grown(spark, tmp_path_factory):
    """Made-up rows with a noisy label, and the folder of a forest grown on them."""
    rows = ML.materialize(spark.range(600).select(
        F.col("id").cast("string").alias("source_key"), F.lit("2020-03-31").cast("date").alias("date"),
        *[F.rand(seed=i).alias(c) for i, c in enumerate(FEATS)], F.rand(seed=9).alias("noise"),
    ).withColumn("label", (F.col("a") + F.col("b") > 1) != (F.col("noise") < 0.25)))
    model = ML.train_forest(rows, FEATS, trees=12, max_depth=9)
    path = str(tmp_path_factory.mktemp("forest") / "model")
    model.save(path)
    return rows, model, Trees.load(spark, path)


def test_whole_forest_scores_like_the_model(grown):
    rows, model, trees = grown
    scored = ML.score(model, rows, FEATS).orderBy("source_key").select(*FEATS, "probability_true").toPandas()
    assert np.allclose(trees.probabilities(scored[FEATS].to_numpy(), [Setting(30, 2, 12)])[:, 0], scored["probability_true"])


def test_larger_minimum_split_scores_like_a_cut_model_and_changes_the_accuracy(spark, grown):
    rows, model, trees = grown
    cut = ML.score(ML.with_min_split(model, 40), rows, FEATS).select(*FEATS, "probability_true").toPandas()
    assert np.allclose(trees.probabilities(cut[FEATS].to_numpy(), [Setting(9, 40, 12)])[:, 0], cut["probability_true"])
    found = count_correct(rows, trees, FEATS, [Setting(9, 2, 12), Setting(9, 40, 12)])
    assert found[Setting(9, 2, 12)][0] == 600 and found[Setting(9, 2, 12)][1] > found[Setting(9, 40, 12)][1]


def test_depth_and_tree_count_cut_every_tree(grown):
    _, model, trees = grown
    x = np.random.default_rng(1).random((50, 3))
    shallow = trees.probabilities(x, [Setting(0, 2, 12), Setting(1, 2, 1), Setting(9, 2, 1)])
    assert len(set(shallow[:, 0])) == 1 and len(set(shallow[:, 1])) <= 2 < len(set(shallow[:, 2]))
