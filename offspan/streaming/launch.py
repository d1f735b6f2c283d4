"""Command-line entry point for the long-running detector. Takes ten positional arguments."""

from __future__ import annotations

import hashlib
import logging
import math
import re
import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from offspan import storage
from offspan.errors import InvalidInputError, UntrainedModelError
from offspan.functions.text import NUMBER_PATTERN
from offspan.functions.vectors import Dense
from offspan.operators.split import Fraction, Split, Threshold
from offspan.operators.updates import (
    Deterministic,
    Distributed,
    Global,
    Randomized,
    UpdateRule,
)
from offspan.runtime import build_session
from offspan.sinks.models import load_model
from offspan.sinks.results import PrintedOutliers, ResultFolders, Sink
from offspan.streaming.detector import StreamingDetector
from offspan.streaming.folders import watch_folders
from offspan.streaming.options import DetectorOptions
from offspan.streaming.running import RunningStream

STATE_SETTING = "spark.offspan.stateDir"
START_SETTING = "spark.offspan.startModel"
STRICT_SETTING = "spark.offspan.strict"
WIDTH_SETTING = "spark.offspan.width"
KEEP_SETTING = "spark.offspan.keepModels"

USAGE = f"""\
usage: offspan TRAIN_DIR MONITOR_DIR NORMAL_DIR OUTLIER_DIR SECONDS VALUE METHOD RULE FILE_SYSTEM SINK

  TRAIN_DIR, MONITOR_DIR   watched folders of text files, one vector per line
  NORMAL_DIR, OUTLIER_DIR  where sink S saves each batch
  SECONDS                  whole seconds between batches
  VALUE                    the threshold, or the fraction of each batch to flag
  METHOD                   T (threshold) or P (fraction)
  RULE                     D (deterministic), R (randomized), Dist (distributed) or G (global)
  FILE_SYSTEM              put in front of all four folders, such as file:// or hdfs://host:8020
  SINK                     P (print the outliers) or S (save both sets)

Spark settings:
  {STATE_SETTING}     the folder from which the detector resumes; for sink S, OUTLIER_DIR/_detector
  {START_SETTING}   a saved model to begin with, instead of waiting for training data
  {WIDTH_SETTING}        the numbers in a vector, instead of going by the first training lines
  {KEEP_SETTING}   how many of its own snapshots a run keeps; by default all
  {STRICT_SETTING}       true to fail on an invalid line instead of quarantining it"""

# Accepted values for the METHOD, RULE and SINK arguments.
METHOD_CODES = {"T": Threshold, "P": Fraction}
RULE_CODES = {"R": Randomized, "G": Global, "D": Deterministic, "Dist": Distributed}
SINK_CODES = ("P", "S")

N_ARGUMENTS = 10
_MAX_SECONDS = 2**63 - 1

_log = logging.getLogger(__name__)


class LaunchError(ValueError):
    """Raised for invalid command-line arguments. ``check`` names the first validation check that failed."""

    def __init__(self, check: str, message: str) -> None:
        super().__init__(message)
        self.check = check


@dataclass(frozen=True)
class LaunchConfig:
    """Validated command-line arguments."""

    train_dir: str
    monitor_dir: str
    normal_dir: str
    outlier_dir: str
    seconds: int
    split: Split
    rule: UpdateRule
    saves: bool

    @classmethod
    def parse(cls, args: Sequence[str | None]) -> LaunchConfig:
        """Parse and validate the arguments in order, without accessing any file system."""
        if len(args) != N_ARGUMENTS or None in args:
            raise LaunchError("count", f"expected exactly {N_ARGUMENTS} arguments")
        *folders, seconds, value, method, rule, fs_prefix, sink = args
        seconds_match = re.fullmatch(r"0*([1-9][0-9]{0,18})", seconds)
        if not seconds_match or int(seconds_match[1]) > _MAX_SECONDS:
            raise LaunchError(
                "interval", f"SECONDS must be a positive whole number, not {seconds!r}"
            )
        split_value = float(value) if re.fullmatch(NUMBER_PATTERN, value) else math.nan
        if not 0 <= split_value < math.inf or (method == "P" and split_value > 1):
            raise LaunchError(
                "threshold",
                f"VALUE must be a number from 0, and at most 1 for P, not {value!r}",
            )
        choices = [
            ("method", method, METHOD_CODES),
            ("rule", rule, RULE_CODES),
            ("sink", sink, SINK_CODES),
        ]
        for check, code, valid_codes in choices:
            if code not in valid_codes:
                raise LaunchError(
                    check,
                    f"{check.upper()} must be one of {', '.join(valid_codes)}, not {code!r}",
                )
        paths = (fs_prefix + folder for folder in folders)
        return cls(
            *paths,
            int(seconds_match[1]),
            METHOD_CODES[method](split_value),
            RULE_CODES[rule](),
            saves=sink == "S",
        )

    def sink(self, to_console: bool = False) -> Sink:
        return (
            ResultFolders(self.normal_dir, self.outlier_dir, "text")
            if self.saves
            else PrintedOutliers(to_console)
        )

    def state_folder(self, spark: SparkSession) -> str:
        """Return the service's state folder, which is stable across launches with the same arguments."""
        if configured_dir := spark.conf.get(STATE_SETTING, None):
            return configured_dir.rstrip("/")
        if self.saves:
            return f"{self.outlier_dir.rstrip('/')}/_detector"
        digest = hashlib.sha256(
            repr((self.train_dir, self.monitor_dir, self.rule)).encode()
        ).hexdigest()
        return f"{storage.get_scratch_root(spark)}/detector-{digest[:16]}"

    def start(self, spark: SparkSession) -> RunningStream:
        """Start or resume the service. Each batch consists of the files that are new since the previous trigger."""
        state_dir = self.state_folder(spark)
        _log.info("Keeping models, metrics and quarantined lines in %s", state_dir)
        model_path, width, retention = (
            spark.conf.get(name, None)
            for name in (START_SETTING, WIDTH_SETTING, KEEP_SETTING)
        )
        strict = spark.conf.get(STRICT_SETTING, "false").lower() == "true"
        detector = StreamingDetector(
            spark,
            state_dir,
            DetectorOptions(
                self.split,
                self.rule,
                Dense(int(width)) if width else None,
                strict=strict,
            ),
            sinks=[self.sink(to_console=spark.sparkContext.master.startswith("local"))],
            start=load_model(spark, model_path).model if model_path else None,
            keep_snapshots=int(retention) if retention else None,
        )
        if self.saves:
            self._claim_outputs(spark, state_dir)
        return watch_folders(detector, self.train_dir, self.monitor_dir, self.seconds)

    def _claim_outputs(self, spark: SparkSession, state_dir: str) -> None:
        """Mark both output folders as owned by ``state_dir``.

        A detector with different state would restart batch numbering and overwrite the existing batches.
        """
        has_checkpoint = storage.exists(spark, f"{state_dir}/checkpoint")
        owner_markers = {
            output_dir: f"{output_dir}/_owner"
            for output_dir in (self.normal_dir, self.outlier_dir)
        }
        for output_dir, marker in owner_markers.items():
            has_other_owner = (
                storage.exists(spark, marker)
                and storage.read_bytes(spark, marker).decode() != state_dir
            )
            if storage.glob_exists(spark, f"{output_dir}/batch_no=*") and (
                has_other_owner or not has_checkpoint
            ):
                raise LaunchError(
                    "output",
                    f"{output_dir} holds batches that do not come from the state in {state_dir}",
                )
        for marker in owner_markers.values():
            storage.write_bytes(spark, marker, state_dir.encode())


def main(args: Sequence[str] | None = None) -> int:
    """Run until interrupted. Return exit code 2 for invalid arguments and 1 for rejected input or output."""
    try:
        config = LaunchConfig.parse(sys.argv[1:] if args is None else args)
    except LaunchError as error:
        print(f"offspan: {error}\n\n{USAGE}", file=sys.stderr)
        return 2
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("offspan").setLevel(logging.INFO)
    try:
        config.start(build_session()).wait()
    except (InvalidInputError, LaunchError, UntrainedModelError) as error:
        print(f"offspan: {error}", file=sys.stderr)
        return 1
    return 0
