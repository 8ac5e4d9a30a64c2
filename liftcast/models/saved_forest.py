"""Convert custom-trained trees to Spark ML's persistence format so they score, save and load like any fitted forest."""

import json
import time
from collections.abc import Iterator
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from liftcast.models.trees import LEAF
from liftcast.runtime import new_scratch_dir

_TREE_SCHEMA = "treeID int, metadata string, weights double"
_NODE_SCHEMA = """treeID int, nodeData struct<
    id int, prediction double, impurity double, impurityStats array<double>, rawCount long, gain double,
    leftChild int, rightChild int,
    split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"""
# Node impurity (variance) is not computed because neither predictions nor feature importances need it.
_NOT_MEASURED = float("nan")


def to_spark_forest(
    spark: SparkSession,
    nodes: pd.DataFrame,
    regressor: RandomForestRegressor,
    num_features: int,
) -> RandomForestRegressionModel:
    """Build a Spark ML model from the output of ``grow_nodes``, using the parameters of ``regressor``."""
    params = {param.name: value for param, value in regressor.extractParamMap().items()}

    def to_json(name: str, **extra: Any) -> str:
        common = {
            "timestamp": time.time_ns() // 10**6,
            "sparkVersion": spark.version,
            "uid": regressor.uid,
        }
        return json.dumps(
            {
                "class": f"org.apache.spark.ml.regression.{name}",
                "defaultParamMap": {},
                **common,
                **extra,
            }
        )

    trees = {
        int(tree_id): group.set_index("place").to_dict("index")
        for tree_id, group in nodes.groupby("tree")
    }
    metadata = to_json(
        "RandomForestRegressionModel",
        paramMap=params,
        numFeatures=num_features,
        numTrees=len(trees),
    )
    tree_rows = [
        (tree_id, to_json("DecisionTreeRegressionModel", paramMap={}), 1.0)
        for tree_id in trees
    ]
    node_rows = [
        (tree_id, node)
        for tree_id, tree in trees.items()
        for node in _serialize_nodes(tree)
    ]
    path = new_scratch_dir(spark, "forest")
    spark.range(1, numPartitions=1).select(F.lit(metadata)).write.text(
        f"{path}/metadata"
    )
    _to_single_partition_df(spark, tree_rows, _TREE_SCHEMA).write.parquet(
        f"{path}/treesMetadata"
    )
    _to_single_partition_df(spark, node_rows, _NODE_SCHEMA).write.parquet(
        f"{path}/data"
    )
    return RandomForestRegressionModel.load(path)


def _to_single_partition_df(
    spark: SparkSession, rows: list[tuple], schema_ddl: str
) -> DataFrame:
    """Create a single-partition DataFrame through Arrow, so writing it needs no Python worker."""
    schema = StructType.fromDDL(schema_ddl)
    records = pa.array(rows, pa.struct(to_arrow_schema(schema)))
    return spark.createDataFrame(pa.Table.from_struct_array(records), schema).coalesce(
        1
    )


def _serialize_nodes(nodes_by_index: dict[int, dict[str, float]]) -> Iterator[tuple]:
    """Yield one tree's nodes in Spark ML's format, with IDs from 0 and parents before their children."""
    ids = {index: node_id for node_id, index in enumerate(sorted(nodes_by_index))}
    for index, node in nodes_by_index.items():
        if 2 * index in ids:
            split = (
                node["gain"],
                ids[2 * index],
                ids[2 * index + 1],
                (int(node["feature"]), [node["threshold"]], -1),
            )
        else:
            split = -1.0, LEAF, LEAF, (LEAF, [], -1)
        impurity_stats = [node["weight"], node["weight"] * node["value"], _NOT_MEASURED]
        yield ids[index], node["value"], _NOT_MEASURED, impurity_stats, int(
            node["weight"]
        ), *split
