"""Tests for fitting the feature encoding on the full training split."""

from liftcast.models.encoding import FeatureEncoding, encoding_aggregate
from tests.compare import get_query_plan
from tests.test_large_forests import make_synthetic_examples


def test_encoding_fit_avoids_collect_aggregate_over_all_rows(spark, monkeypatch):
    train = make_synthetic_examples(spark, 2_000)
    expected = FeatureEncoding.from_dict(
        train.rows.select(encoding_aggregate()).first()[0].asDict(recursive=True)
    )
    plans, original_first = [], type(train.rows).first
    monkeypatch.setattr(
        type(train.rows),
        "first",
        lambda df: plans.append(get_query_plan(df)) or original_first(df),
    )
    assert FeatureEncoding.fit(train) == expected

    plans_above_scans = "".join(plans).split("Range (")[:-1]
    assert plans_above_scans and not any(
        plan.rsplit("HashAggregate", 1)[0].endswith("Object")
        for plan in plans_above_scans
    )
