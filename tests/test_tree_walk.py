"""An independent check of model scoring: the fitted trees are parsed from their
printed form and walked in NumPy over the assembled feature vectors; the summed
margins must give MLlib's predictions."""

from __future__ import annotations

import re

import numpy as np
from pyspark.ml.functions import vector_to_array

from roomcast.operators.model import ModelConfig, fit_classifier
from roomcast.plans.loads import current

SPLIT = re.compile(r"^\s*If \(feature (\d+) <= ([-0-9.eE]+)\)")
CATEGORY_SPLIT = re.compile(r"^\s*If \(feature (\d+) in \{([-0-9.eE,]*)\}\)")
LEAF = re.compile(r"^\s*Predict: ([-0-9.eE]+)")


def parse_tree(text: str):
    """Nested ((feature, op, value), left, right) tuples or a float leaf, from a tree's debug string.

    Continuous splits print as ``feature f <= t``; the one-hot slots carry binary metadata, so
    their splits print as ``feature f in {categories}``.
    """
    lines = [ln for ln in text.splitlines() if ln.strip().startswith(("If", "Else", "Predict"))]
    pos = 0

    def node():
        nonlocal pos
        line = lines[pos]
        pos += 1
        leaf = LEAF.match(line)
        if leaf:
            return float(leaf.group(1))
        m = SPLIT.match(line)
        if m:
            test = (int(m.group(1)), "<=", float(m.group(2)))
        else:
            c = CATEGORY_SPLIT.match(line)
            test = (int(c.group(1)), "in", {float(v) for v in c.group(2).split(",") if v})
        left = node()
        assert lines[pos].strip().startswith("Else")
        pos += 1
        right = node()
        return test, left, right

    return node()


def walk(tree, x: np.ndarray) -> float:
    while not isinstance(tree, float):
        (feature, op, value), left, right = tree
        goes_left = x[feature] <= value if op == "<=" else x[feature] in value
        tree = left if goes_left else right
    return tree


def test_numpy_tree_walk_matches_predictions(spark, odd_dir):
    cfg = ModelConfig(
        "walk",
        ("no_of_adults", "no_of_week_nights", "avg_price_per_room", "no_of_special_requests", "arrival_month"),
        ("market_segment_type", "room_type_reserved"),
        n_estimators=8,
        max_depth=3,
    )
    rows = current(spark, odd_dir)
    model, _ = fit_classifier(rows.where("split = 'train'"), cfg)
    gbt = model.stages[-1]
    trees = [parse_tree(t.toDebugString) for t in gbt.trees]
    weights = list(gbt.treeWeights)
    scored = model.transform(rows.where("split = 'test'")).select(vector_to_array("features").alias("x"), "prediction").collect()
    assert scored
    for r in scored:
        x = np.asarray(r["x"])
        margin = sum(w * walk(t, x) for w, t in zip(weights, trees))
        assert float(margin > 0) == r["prediction"]
