"""Per-user feature contributions to the random forest's score.

Each split on a user's decision path changes the engagement rate of the training samples, and that
change is attributed to the split feature. Averaged over the trees, the contributions sum exactly to
the score minus the base score. They depend only on the leaf, so they are precomputed per leaf and
joined to the users, which avoids running Python per row.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from poolpulse.functions.columns import aliased_columns
from poolpulse.ml.forest import DEFAULT_SCORE, Forest
from poolpulse.scratch import create_scratch_folder
from poolpulse.sources.tables import create_small_dataframe

# Maps node id to node; the root has id 0. Each node has a `rate`, a `feature` and `children`.
Tree = dict[int, Row]


def explain(forest: Forest, df: DataFrame) -> DataFrame:
    """Return each feature's contribution to the score, with one row per user and feature.

    `base_score` plus the sum of a user's `contribution` values equals their `score`.
    `contribution_rank` is 1 for the feature with the largest absolute contribution.
    """
    spark, features = df.sparkSession, forest.features
    if forest.trees is None:
        trees = {0: {0: Row(rate=DEFAULT_SCORE, children=[])}}
        user_leaves_df = df.selectExpr("user_id", "0 AS tree", "0 AS leaf")
    else:
        trees = _read_trees(spark, forest)
        prepared_df = forest.prepare.transform(df)
        predictions_df = forest.trees.transform(
            prepared_df, {forest.trees.leafCol: "leaves"}
        )
        leaves = vector_to_array("leaves").cast("array<int>")
        user_leaves_df = predictions_df.select(
            "user_id", F.posexplode(leaves).alias("tree", "leaf")
        )

    # Safe to broadcast: the leaf table has at most trees * 2 ** depth rows, regardless of user count.
    contributions_df = _build_leaf_contributions(spark, trees, features)
    sums = aliased_columns(
        **{
            name: f"sum({name})"
            for name in contributions_df.drop("tree", "leaf").columns
        }
    )
    totals_df = (
        user_leaves_df.join(F.broadcast(contributions_df), ["tree", "leaf"])
        .groupBy("user_id")
        .agg(*sums)
    )
    structs_sql = ", ".join(
        f"""struct(-abs(credit_{name}) AS weakness, '{name}' AS feature,
                   DOUBLE({name}) AS feature_value, credit_{name} AS contribution)"""
        for name in features
    )
    return (
        totals_df.join(df.select("user_id", *features), "user_id")
        .selectExpr(
            "*", f"posexplode(sort_array(array({structs_sql}))) AS (place, part)"
        )
        .select(
            "user_id",
            "part.feature",
            "part.feature_value",
            "part.contribution",
            *aliased_columns(contribution_rank="place + 1"),
            "base_score",
            "score",
        )
    )


def _read_trees(spark: SparkSession, forest: Forest) -> dict[int, Tree]:
    """Return the trees by id, excluding those with an empty bootstrap sample, which do not vote.

    MLlib exposes the class counts of internal nodes only in a saved model, so the model is saved
    and read back.
    """
    model_path = f"{create_scratch_folder(spark, 'forest')}/trees"
    forest.trees.save(model_path)
    nodes_df = spark.read.parquet(f"{model_path}/data").select("treeID", "nodeData.*")
    node_cols = aliased_columns(
        rate="try_divide(impurityStats[1], impurityStats[0] + impurityStats[1])",
        feature="split.featureIndex",
        children="IF(leftChild < 0, array(), array(leftChild, rightChild))",
    )
    trees = defaultdict(dict)
    for node in (
        nodes_df.select("treeID", "id", *node_cols).where("rate IS NOT NULL").collect()
    ):
        trees[node.treeID][node.id] = node
    return trees


def _build_leaf_contributions(
    spark: SparkSession, trees: dict[int, Tree], features: Sequence[str]
) -> DataFrame:
    """Build a lookup table of each leaf's share of the base score, score and feature contributions."""
    records = [
        (
            tree_id,
            leaf_id,
            *(np.append([tree[0].rate, rate], contributions) / len(trees)).tolist(),
        )
        for tree_id, tree in trees.items()
        for leaf_id, (rate, contributions) in enumerate(
            _iter_leaves(tree, tree[0], np.zeros(len(features)))
        )
    ]
    value_cols = ["base_score", "score", *(f"credit_{name}" for name in features)]
    schema = "tree int, leaf int, " + ", ".join(f"{name} double" for name in value_cols)
    return create_small_dataframe(spark, records, schema)


def _iter_leaves(
    tree: Tree, node: Row, contributions: np.ndarray
) -> Iterator[tuple[float, np.ndarray]]:
    """Yield each leaf's rate and contributions from left to right, matching MLlib's leaf indices."""
    if not node.children:
        yield node.rate, contributions
    for child in map(tree.get, node.children):
        child_contributions = contributions.copy()
        child_contributions[node.feature] += child.rate - node.rate
        yield from _iter_leaves(tree, child, child_contributions)
