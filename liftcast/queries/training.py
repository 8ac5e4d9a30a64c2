"""Queries that build and profile the training data."""

from pyspark.sql import DataFrame, SparkSession

from liftcast.models import examples, metrics, profile
from liftcast.models.encoding import UNFITTED_ENCODING, FeatureEncoding
from liftcast.queries import inputs
from liftcast.runtime import new_scratch_dir
from liftcast.sources.files import HadoopPath


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows with no missing features, with the last 30 days marked as the test set."""
    return examples.build_training_set(inputs.load_examples(spark, data_dir))


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and date range of the training and test sets."""
    return examples.summarize_split(inputs.load_examples(spark, data_dir))


def encode_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoding on the training set, save it, and encode both splits with the reloaded copy."""
    dataset = inputs.load_examples(spark, data_dir)
    train, _ = dataset.split()
    if not train.samples:
        return UNFITTED_ENCODING.describe(train.labelled())
    encoding_path = HadoopPath(
        spark, f"{new_scratch_dir(spark, 'encoding')}/encoding.json"
    )
    encoding_path.write_json(FeatureEncoding.fit(train).to_dict())
    return FeatureEncoding.from_dict(encoding_path.read_json()).describe(
        dataset.labelled()
    )


def baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return test set RMSE, MAE and R-squared for the naive baselines that a model must beat."""
    _, test = inputs.load_examples(spark, data_dir).split()
    return metrics.baseline_metrics(test.rows)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in the label and each numeric feature between the training period and the last 30 days."""
    return profile.feature_drift(inputs.load_examples(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations among the label and numeric features in the training set."""
    train, _ = inputs.load_examples(spark, data_dir).split()
    return profile.feature_correlations(train)


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of the label and each numeric feature, for range checks at serving time."""
    return profile.feature_quantiles(inputs.features(spark, data_dir))
