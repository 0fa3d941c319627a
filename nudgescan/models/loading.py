"""Load a detector from a folder, inferring its storage format."""

from pyspark.sql import SparkSession

from nudgescan.models.detector import LOGISTIC_REGRESSION, RANDOM_FOREST, Detector
from nudgescan.models.tabular import ForestDetector, LinearDetector
from nudgescan.models.trained import TrainedDetector
from nudgescan.sources.tables import DETECTOR_FEATURES
from nudgescan.storage.files import exists
from nudgescan.storage.results import resolve_version_path

_TABULAR_DETECTORS = {
    LOGISTIC_REGRESSION: LinearDetector,
    RANDOM_FOREST: ForestDetector,
}


def load_detector(
    spark: SparkSession, folder: str, model: str = LOGISTIC_REGRESSION
) -> Detector:
    """Load ``model`` from the folder's tables if present, else the detector saved by training."""
    if exists(spark, DETECTOR_FEATURES.path(resolve_version_path(spark, folder))):
        return _TABULAR_DETECTORS[model].load(spark, folder)
    return TrainedDetector.load(spark, folder)
