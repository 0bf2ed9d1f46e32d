"""Spark ML wrappers for preprocessing and regression metrics, for use with ``Pipeline`` and ``CrossValidator``."""

from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from tiercast.config import CleaningConfig, FeatureConfig, require_choice
from tiercast.features.preprocessor import Preprocessor
from tiercast.features.training_set import TrainingSet
from tiercast.operators.metrics import (
    LOWER_IS_BETTER,
    REGRESSION_METRICS,
    regression_scorecard,
)
from tiercast.schema import KEY, TARGET


class CustomerFeaturesModel(Model):
    """Adds the vector column ``features`` to raw customer rows."""

    def __init__(self, preprocessor: Preprocessor):
        super().__init__()
        self.preprocessor = preprocessor

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.preprocessor.transform(dataset).withColumn(
            "features", array_to_vector("features")
        )


class CustomerFeatures(Estimator):
    """Fits the feature preprocessor on the training data, so cross-validation refits it for each fold."""

    def __init__(
        self,
        features: FeatureConfig = FeatureConfig(),
        cleaning: CleaningConfig = CleaningConfig(),
        target: str = TARGET,
    ):
        super().__init__()
        self.features = features
        self.cleaning = cleaning
        self.target = target

    def _fit(self, dataset: DataFrame) -> CustomerFeaturesModel:
        return CustomerFeaturesModel(
            TrainingSet(dataset, self.target, self.cleaning).preprocessor(self.features)
        )


class ValueEvaluator(Evaluator):
    """Evaluates ``prediction`` against the target with a regression metric, returning NaN if it is undefined."""

    def __init__(self, metric: str = "spearman", target: str = TARGET):
        super().__init__()
        require_choice("metric", metric, REGRESSION_METRICS)
        self.metric = metric
        self.target = target

    def _evaluate(self, dataset: DataFrame) -> float:
        predictions = dataset.select(KEY, self.target, "prediction").toDF(
            KEY, "actual", "predicted"
        )
        (score,) = (
            regression_scorecard(predictions, groups=()).select(self.metric).first()
        )
        return float("nan") if score is None else score

    def isLargerBetter(self) -> bool:
        return self.metric not in LOWER_IS_BETTER
