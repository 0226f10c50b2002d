"""Compile fitted tree ensembles to SQL, so that candidates in array columns can be scored without exploding them."""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.regression import RandomForestRegressionModel

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


def weighted_sum_sql(
    model: GBTClassificationModel | RandomForestRegressionModel, features: str
) -> str:
    """Return SQL for the weighted sum of the tree predictions. ``features`` names the numeric feature array."""

    def tree_to_sql(nodes: Iterator[tuple[str, str, str]]) -> str:
        feature, threshold, prediction = next(nodes)
        if prediction:
            return f"{prediction}D"
        return f"if({features}[{feature}] <= {threshold}D, {tree_to_sql(nodes)}, {tree_to_sql(nodes)})"

    preorder_nodes = iter(_NODE_PATTERN.findall(model.toDebugString))
    return " + ".join(
        f"{weight}D * {tree_to_sql(preorder_nodes)}" for weight in model.treeWeights
    )
