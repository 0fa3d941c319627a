"""Common interface for all detector implementations."""

from typing import Protocol

from pyspark.sql import DataFrame

LOGISTIC_REGRESSION = "logistic_regression"
RANDOM_FOREST = "random_forest"
# In order of preference: ties are broken in favor of the simpler model.
MODEL_NAMES = (LOGISTIC_REGRESSION, RANDOM_FOREST)


class Detector(Protocol):
    """A binary classifier that detects manipulative wording using only the text."""

    @property
    def name(self) -> str:
        """The classifier type, one of ``MODEL_NAMES``."""

    def classify(self, df: DataFrame) -> DataFrame:
        """Add the Boolean ``prediction`` and a ``probability`` for ``text``, without a shuffle."""
