import pytest
from numpy.testing import assert_allclose
from pyspark.ml import Pipeline
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import log

from tests import brute_force, shop
from tiercast.config import FeatureConfig
from tiercast.schema import KEY, TARGET
from tiercast.sources.tables import read_customers_with_valid_target
from tiercast.spark_ml import CustomerFeatures, ValueEvaluator


def test_feature_pipeline_and_evaluator_work_with_spark_ml(spark, data_dir, customers):
    train_df = read_customers_with_valid_target(spark, data_dir).withColumn(
        "label", log(TARGET)
    )
    stages = [CustomerFeatures(FeatureConfig(degree=1)), LinearRegression()]
    predictions_df = Pipeline(stages=stages).fit(train_df).transform(train_df)

    train_pdf = shop.filter_valid_target(customers)
    expected = brute_force.predict_log_ridge(train_pdf, train_pdf, alpha=0, degree=1)
    assert_allclose(
        predictions_df.orderBy(KEY).select("prediction").toPandas()["prediction"],
        expected,
        atol=1e-8,
    )
    assert ValueEvaluator().evaluate(predictions_df) == pytest.approx(
        brute_force.spearman(train_pdf[TARGET], expected)
    )
