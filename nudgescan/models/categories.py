"""Multiclass classification of texts by category of manipulative wording."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import ClassificationModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nudgescan.functions.expressions import constant_array
from nudgescan.models.trained import apply_classifier
from nudgescan.models.training import Trainer, logistic_regression
from nudgescan.operators.corpus import filter_categorized
from nudgescan.operators.features import add_text_features
from nudgescan.operators.splits import TEST_FILTER, TRAIN_FILTER
from nudgescan.sources.tables import collect_bounded

MAX_CATEGORIES = 10_000
# Rare categories have few examples each, so their weights need regularization.
REG_PARAM = 0.01


@dataclass(frozen=True)
class CategoryModel:
    """A multinomial classifier over the text features, with its class names."""

    names: Sequence[str]
    vectorizer: PipelineModel
    classifier: ClassificationModel

    @classmethod
    def fit(
        cls, examples: DataFrame, max_categories: int = MAX_CATEGORIES
    ) -> "CategoryModel":
        """Fit a model that predicts ``category`` on the training split.

        Fails above ``max_categories`` because every task holds a weight vector per category.
        """
        labels_df = examples.filter(TRAIN_FILTER).select("category").distinct()
        names = sorted(
            name
            for (name,) in collect_bounded(labels_df, max_categories, "the class list")
        )
        label = (
            F.array_position(constant_array(names, "string"), F.col("category")).cast(
                "int"
            )
            - 1
        )
        trainer = Trainer.prepare(examples.withColumn("label_index", label))
        return cls(
            names, trainer.vectorizer, *trainer.fit(logistic_regression(REG_PARAM))
        )

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the ``predicted_category`` of ``text``, without a shuffle."""
        vectors = self.vectorizer.transform(add_text_features(df))
        category = constant_array(self.names, "string")[F.col("predicted")]
        scored_df = apply_classifier(self.classifier, vectors)
        return scored_df.select(*df.columns, category.alias("predicted_category"))


def predict_categories(
    examples: DataFrame, max_categories: int = MAX_CATEGORIES
) -> DataFrame:
    """Fit a model to ``category`` and add ``predicted_category`` to the test rows.

    Categories are trimmed and lowercased; rows without a category are excluded.
    """
    df = filter_categorized(examples)
    predictions_df = CategoryModel.fit(df, max_categories).classify(
        df.filter(TEST_FILTER)
    )
    return predictions_df.select("text_id", "category", "predicted_category")
