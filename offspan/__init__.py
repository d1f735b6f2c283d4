"""Subspace-based anomaly detection for vectors in Spark tables and streams."""

import sys

from pyspark import cloudpickle

from offspan.errors import (
    InvalidInputError,
    LateRowsError,
    MissingModelError,
    NotConvergedError,
    UntrainedModelError,
)
from offspan.functions.text import parse_lines
from offspan.functions.vectors import Dense, Sparse, with_features, with_unit_vector
from offspan.model import Model, Shape
from offspan.operators.detect import detect, with_score
from offspan.operators.split import Fraction, Threshold
from offspan.operators.updates import (
    Deterministic,
    Distributed,
    Global,
    Randomized,
    fit,
)
from offspan.sinks.models import load_model, save_model
from offspan.sinks.results import PrintedOutliers, ResultFolders
from offspan.sources.text_files import read_lines, watch_lines
from offspan.streaming.detector import StreamingDetector
from offspan.streaming.options import DetectorOptions

__all__ = [
    "Dense",
    "DetectorOptions",
    "Deterministic",
    "Distributed",
    "Fraction",
    "Global",
    "InvalidInputError",
    "LateRowsError",
    "MissingModelError",
    "Model",
    "NotConvergedError",
    "PrintedOutliers",
    "Randomized",
    "ResultFolders",
    "Shape",
    "Sparse",
    "StreamingDetector",
    "Threshold",
    "UntrainedModelError",
    "detect",
    "fit",
    "load_model",
    "parse_lines",
    "read_lines",
    "save_model",
    "watch_lines",
    "with_features",
    "with_score",
    "with_unit_vector",
]

# Pickle kernels by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
