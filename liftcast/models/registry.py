"""A registry of versioned models and their training run records."""

from collections.abc import Iterable
from dataclasses import asdict
from typing import Any

from pyspark.ml import PipelineModel
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from liftcast.models.encoding import FeatureEncoding
from liftcast.models.examples import Examples
from liftcast.models.forest import ForestSettings, VolumeModel
from liftcast.models.metrics import METRIC_PLACES, TEST_METRICS
from liftcast.models.trees import Trees
from liftcast.schemas import DATE, DOUBLE, LONG, MODEL_INPUT, TEXT, build_struct
from liftcast.sources.files import HadoopPath
from liftcast.sources.versions import Version, VersionStore

RUN_RESULTS_SCHEMA = build_struct(
    train_samples=LONG,
    test_samples=LONG,
    train_start_date=DATE,
    train_end_date=DATE,
    test_start_date=DATE,
    test_end_date=DATE,
    **dict.fromkeys(TEST_METRICS, DOUBLE),
)
RUN_RECORD_SCHEMA = build_struct(
    build_struct(model_version=TEXT),
    RUN_RESULTS_SCHEMA,
    snapshot=TEXT,
    source_commit=TEXT,
    input_schema=TEXT,
)


class NotAVolumeModel(TypeError):
    """Raised when a saved version is not a pipeline that ends in a regression forest."""


def compute_run_results(
    model: VolumeModel, train: Examples, test: Examples
) -> dict[str, Any]:
    """Return the model's test metrics, plus the sample count and date range of the train and test sets."""
    results = model.evaluate(test)
    for name, split in {"train": train, "test": test}.items():
        results[f"{name}_samples"] = split.samples
        results[f"{name}_start_date"], results[f"{name}_end_date"] = (
            split.first_date,
            split.last_date,
        )
    return results


class ModelRegistry(VersionStore):
    """Versions named ``model_YYYYMMDD_HHMMSS``, each with ``pipeline/``, ``metrics.json`` and ``run.json``.

    A model and its run record become visible together, or not at all.
    """

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, root, "model")

    def register(
        self,
        model: VolumeModel,
        settings: ForestSettings,
        results: dict[str, Any],
        snapshot: str | None = None,
        source_commit: str | None = None,
        run_id: str | None = None,
    ) -> Version:
        """Save ``model`` as a new version, recording its ``compute_run_results`` output and training snapshot."""
        results = {
            name: round(value, METRIC_PLACES) if isinstance(value, float) else value
            for name, value in results.items()
        }

        def write_artifacts(path: str) -> dict[str, Any]:
            record = results | {
                "model_version": path.rsplit("/", 1)[-1],
                "snapshot": snapshot,
                "source_commit": source_commit,
                "input_schema": MODEL_INPUT.simpleString(),
            }
            model.pipeline.save(f"{path}/pipeline")
            HadoopPath(self.spark, f"{path}/metrics.json").write_json(results)
            HadoopPath(self.spark, f"{path}/run.json").write_json(record)
            return {
                "run": record,
                "settings": asdict(settings),
                "importances": model.importances(),
                "encoding": model.encoding.to_dict(),
            }

        return self.create(write_artifacts, run_id=run_id)

    def load(self, name: str | None = None) -> VolumeModel:
        """Load the named model version, defaulting to the latest committed one."""
        version = self.version(name)
        if "encoding" not in version.facts:
            raise NotAVolumeModel(f"{version.path} was not saved as a volume model")
        pipeline = PipelineModel.load(f"{version.path}/pipeline")
        if not isinstance(pipeline.stages[-1], RandomForestRegressionModel):
            raise NotAVolumeModel(
                f"The pipeline in {version.path} does not end in a regression forest"
            )
        return VolumeModel(
            pipeline, FeatureEncoding.from_dict(version.facts["encoding"]), version.name
        )

    def load_trees(self, name: str | None = None) -> Trees:
        """Load a saved forest as ``Trees`` for scoring on executors.

        The nodes are collected to the driver; their number is bounded by the forest's settings.
        """
        nodes_df = self.spark.read.parquet(
            f"{self.version(name).path}/pipeline/stages/*RandomForest*/data"
        ).select(
            F.col("treeID").alias("tree"),
            F.col("nodeData.id").alias("node"),
            F.col("nodeData.split.featureIndex").alias("feature"),
            F.get("nodeData.split.leftCategoriesOrThreshold", 0).alias("threshold"),
            F.col("nodeData.leftChild").alias("left"),
            F.col("nodeData.rightChild").alias("right"),
            F.col("nodeData.prediction").alias("value"),
        )
        return Trees.from_nodes(nodes_df.toArrow().to_pandas())

    def runs(self, versions: Iterable[Version] = ()) -> DataFrame:
        """Return one run record per given version, defaulting to all committed versions."""
        paths = [f"{version.path}/run.json" for version in versions or self.versions()]
        return self.spark.read.schema(RUN_RECORD_SCHEMA).json(paths)
