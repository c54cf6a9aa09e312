"""Model registry and drift detection against bias and feature importance baselines."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from footfall.tables.files import FileSystemClient

# A metric has drifted if its absolute change exceeds this tolerance.
DRIFT_TOLERANCE = 0.005

Metrics = Mapping[str, float | None]


class MetricChange(NamedTuple):
    """A metric's baseline and current values. ``drifted`` is None if either is missing."""

    metric: str
    old_value: float | None
    new_value: float | None
    drifted: bool | None


@dataclass(frozen=True)
class DriftCheck:
    """Options for comparing a report with the baseline and registering it as the new baseline."""

    skip: bool = False
    register_baseline: bool = False
    tolerance: float = DRIFT_TOLERANCE


# The first run has no baseline to compare against.
FIRST_RUN_CHECK = DriftCheck(skip=True, register_baseline=True)


def compare_metrics(
    baseline: Metrics, current: Metrics, tolerance: float = DRIFT_TOLERANCE
) -> list[MetricChange]:
    """Return a :class:`MetricChange` for each metric in either ``baseline`` or ``current``."""
    changes = []
    for metric in {**baseline, **current}:
        before = baseline.get(metric)
        after = current.get(metric)
        drifted = (
            None if before is None or after is None else abs(after - before) > tolerance
        )
        changes.append(MetricChange(metric, before, after, drifted))
    return changes


class ModelRegistry:
    """Versioned JSON entries by kind: 'model', and the 'bias' and 'importance' baselines.

    Entries are immutable, so the directory is also an audit trail of the active versions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files = FileSystemClient(spark)

    def register(self, kind: str, entry: dict) -> str:
        """Store ``entry`` as the next version of its kind, and return its path."""
        path = f"{self.path}/{kind}/version-{len(self._versions(kind)) + 1:06d}.json"
        self._files.write_json(path, entry)
        return path

    def latest_path(self, kind: str) -> str | None:
        return max(self._versions(kind), default=None)

    def latest(self, kind: str) -> dict:
        """Return the latest entry of ``kind``. Raises LookupError if there is none."""
        path = self.latest_path(kind)
        if path is None:
            raise LookupError(f"No {kind} entry is registered in {self.path}.")
        return self._files.read_json(path)

    def changes(self, kind: str, report: dict, check: DriftCheck) -> list[MetricChange]:
        """Compare the report's ``metrics`` with the latest baseline.

        Returns an empty list if the check is skipped. Raises ValueError if the report and the
        baseline were generated with different settings.
        """
        if check.skip:
            return []
        baseline = self.latest(kind)
        if baseline["settings"] != report["settings"]:
            raise ValueError(
                f"The {kind} baseline was made with {baseline['settings']}, "
                f"but this report with {report['settings']}."
            )
        return compare_metrics(baseline["metrics"], report["metrics"], check.tolerance)

    def _versions(self, kind: str) -> list[str]:
        entries = self._files.entries(f"{self.path}/{kind}")
        return [entry.path for entry in entries if entry.name.startswith("version-")]
