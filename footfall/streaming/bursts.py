"""Burst and escalation detectors.

:class:`WatermarkedBurstDetector` is a plain streaming aggregation. It is the cheapest option, but
drops late rows for closed windows. The other detectors count every row regardless of arrival order.
Each stores a :class:`~footfall.tables.history.BatchHistory` alongside its output and reruns the
batch operator over the time range affected by a micro-batch, so late rows update the results.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.markers import ALERT_MARKERS, WARNING_MARKERS
from footfall.functions.times import SECOND, timestamp_literal
from footfall.operators.bursts import (
    COUNT_COLUMN,
    MIN_WARNINGS,
    TWO_TIME_COLUMNS,
    WINDOW,
    count_warnings,
    get_escalation_candidates,
    find_escalations,
    detect_sliding_bursts,
    count_warnings_by_timestamp,
    detect_watermarked_bursts,
)
from footfall.operators.events import (
    parse_events,
    may_contain_markers,
    filter_warning_events,
    with_client_time,
)
from footfall.operators.keys import null_safe_join
from footfall.operators.stagger import compute_stagger_windows
from footfall.sources.feeds import filter_from_start_position
from footfall.streaming.runner import (
    DEFAULT_INTERVAL,
    MicroBatch,
    start_table_append,
    start_foreach_batch,
    window_state,
)
from footfall.tables.batches import BatchTable, KeyedTable
from footfall.tables.history import BatchHistory


def parse_warning_candidates(
    records: DataFrame, markers: Sequence[str] = WARNING_MARKERS
) -> DataFrame:
    """Parse log records that may be warnings. Others skip parsing and keep only timestamps."""
    candidate_payload = F.when(may_contain_markers(markers), F.col("payload"))
    return parse_events(records.withColumn("payload", candidate_payload))


class WatermarkedBurstDetector:
    """Detects bursts windowed by both row time and arrival time.

    When a window closes, its bursts are appended to ``bursts`` and its state is evicted.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_warnings: int = MIN_WARNINGS,
        window: int = WINDOW,
        watermark_delay: int = 5 * SECOND,
        markers: Sequence[str] = WARNING_MARKERS,
    ):
        self._markers = markers
        self._min_warnings = min_warnings
        self._window = window
        self._allowance = watermark_delay
        schema = f"action string, row_minute timestamp, arrival_minute timestamp, {COUNT_COLUMN} bigint"
        self.bursts = BatchTable(spark, f"{output}/bursts", schema)

    def start(
        self, events: DataFrame, checkpoint_dir: str, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Consume the unfiltered event stream, including non-warning events."""
        bursts = detect_watermarked_bursts(
            events, self._allowance, self._window, self._min_warnings, self._markers
        )
        with window_state(events.sparkSession):
            return start_table_append(
                bursts, self.bursts, "watermarked", checkpoint_dir, interval
            )


class TumblingBurstDetector:
    """Writes each burst to ``bursts`` exactly once, when any event arrives in a later window.

    Windows close based on the first entry of ``clocks``, the consumer's timestamp, so client clock
    skew cannot close a window. If late warnings arrive for an emitted burst, its updated count goes
    to ``corrections``. Counts for open windows survive a restart, even if ``markers`` changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_warnings: int = MIN_WARNINGS,
        window: int = WINDOW,
        clocks: Mapping[str, str] = TWO_TIME_COLUMNS,
        markers: Sequence[str] = WARNING_MARKERS,
    ):
        self._min_warnings = min_warnings
        self._window = window
        self._clocks = clocks
        self._markers = markers
        self._keys = ["action", *clocks]
        schema = ", ".join(["action string", *(f"{name} timestamp" for name in clocks)])
        schema += f", {COUNT_COLUMN} bigint"
        self._counts = BatchHistory(
            spark, f"{output}/warning_counts", schema, self._keys[1]
        )
        self.bursts = BatchTable(spark, f"{output}/bursts", schema)
        self.corrections = BatchTable(spark, f"{output}/corrections", schema)

    def start(
        self, events: DataFrame, checkpoint_dir: str, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Consume the unfiltered event stream, including non-warning events."""
        projected = events.select("action", "error_msg", *self._clocks.values())
        return start_foreach_batch(
            projected, self.process, "tumbling", checkpoint_dir, interval
        )

    def start_on_log(
        self,
        records: DataFrame,
        checkpoint_dir: str,
        interval: str = DEFAULT_INTERVAL,
        start_position: str = "earliest",
    ) -> StreamingQuery:
        """Consume ``event_records``. ``start_position`` applies only to the first run."""
        filtered = filter_from_start_position(
            records, start_position, checkpoint_dir, "tumbling"
        )
        events = parse_warning_candidates(filtered, self._markers)
        if "created_ts" in self._clocks.values():
            events = with_client_time(events)
        return self.start(events, checkpoint_dir, interval)

    def read(self) -> DataFrame:
        """Return the emitted bursts, each with its latest count."""
        versions = self.bursts.read().union(self.corrections.read())
        return versions.groupBy(*self._keys).agg(
            F.max(COUNT_COLUMN).alias(COUNT_COLUMN)
        )

    def process(self, events: DataFrame, batch: MicroBatch) -> None:
        """Store the batch's counts, then write bursts and corrections for closed windows."""
        first_open = self._first_open(batch.number - 1)
        counts = count_warnings(events, self._clocks, self._window, self._markers)
        span = self._counts.append(counts, batch.number, batch.stream)
        if span.earliest is None:
            return
        first_open = span.earliest if first_open is None else first_open
        last_closed = max(span.high_mark, first_open) - self._window
        bursts = self._bursts_between(
            min(span.earliest, first_open), last_closed, batch.number
        )
        if span.earliest < first_open:
            emitted = self._bursts_between(
                span.earliest, first_open - self._window, batch.number - 1
            )
            changed = null_safe_join(bursts, emitted, bursts.columns, "left_anti")
            self.corrections.append(
                null_safe_join(changed, emitted, self._keys, "left_semi"), batch.name
            )
            bursts = null_safe_join(changed, emitted, self._keys, "left_anti")
        if min(span.earliest, first_open) <= last_closed:
            self.bursts.append(bursts, batch.name)

    def close(self) -> None:
        """Signal the end of input and flush the remaining open window."""
        last_batch_id = self._counts.last_number()
        open_window = self._counts.span(last_batch_id).high_mark
        if open_window is not None:
            self.bursts.append(
                self._bursts_between(open_window, open_window, last_batch_id),
                f"end{open_window}",
            )

    def _first_open(self, batch_id: int) -> int | None:
        """Return the start of the first window still open after batch ``batch_id``."""
        latest_window = self._counts.span(batch_id).high_mark
        return (
            latest_window + self._window
            if self.bursts.has(f"end{latest_window}")
            else latest_window
        )

    def _bursts_between(
        self, first_window: int, last_window: int, max_batch_id: int
    ) -> DataFrame:
        grouped = self._counts.between(first_window, last_window, max_batch_id).groupBy(
            *self._keys
        )
        return grouped.agg(F.sum(COUNT_COLUMN).alias(COUNT_COLUMN)).filter(
            F.col(COUNT_COLUMN) >= self._min_warnings
        )


class SlidingBurstDetector:
    """Writes to ``flagged`` each warning whose trailing window reaches the burst threshold."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_warnings: int = MIN_WARNINGS,
        window: int = WINDOW,
        markers: Sequence[str] = WARNING_MARKERS,
    ):
        self._markers = markers
        self._min_warnings = min_warnings
        self._window = window
        schema = "seq_no bigint, action string, row_ts timestamp"
        self._warnings = BatchHistory(spark, f"{output}/warnings", schema, "row_ts")
        self.flagged = KeyedTable(
            spark,
            f"{output}/flagged",
            f"{schema}, {COUNT_COLUMN} bigint",
            self._latest_counts,
        )

    def start(
        self, events: DataFrame, checkpoint_dir: str, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Consume the warnings in an event stream."""
        warnings = filter_warning_events(events, self._markers).select(
            "seq_no", "action", "row_ts"
        )
        return start_foreach_batch(
            warnings, self.process, "sliding", checkpoint_dir, interval
        )

    def process(self, warnings: DataFrame, batch: MicroBatch) -> None:
        """Recompute counts for the batch's warnings and for those up to one window later."""
        span = self._warnings.append(warnings, batch.number, batch.stream)
        if span.earliest is None:
            return
        warnings_in_range = self._warnings.between(
            span.earliest - self._window, span.latest + self._window, batch.number
        )
        bursts = detect_sliding_bursts(
            warnings_in_range, self._window, self._min_warnings
        )
        self.flagged.apply(
            bursts.filter(F.col("row_ts") >= timestamp_literal(span.earliest)),
            batch.name,
        )

    @staticmethod
    def _latest_counts(flagged: DataFrame) -> DataFrame:
        return flagged.groupBy("seq_no", "action", "row_ts").agg(
            F.max(COUNT_COLUMN).alias(COUNT_COLUMN)
        )


class StaggerBurstDetector:
    """Maintains stagger windows per action, including open windows, and reports bursts."""

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        min_warnings: int = MIN_WARNINGS,
        window: int = WINDOW,
        markers: Sequence[str] = WARNING_MARKERS,
    ):
        self._markers = markers
        self._min_warnings = min_warnings
        self._window = window
        counts_schema = "action string, row_ts timestamp, warnings bigint"
        self._moments = BatchHistory(
            spark, f"{output}/moments", counts_schema, "row_ts"
        )
        windows_schema = f"action string, window_start timestamp, {COUNT_COLUMN} bigint, last_warning timestamp"
        self.windows = KeyedTable(
            spark, f"{output}/windows", windows_schema, self._add_up
        )

    def start(
        self, events: DataFrame, checkpoint_dir: str, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Consume the warnings in an event stream."""
        warnings = filter_warning_events(events, self._markers).select(
            "action", "row_ts"
        )
        return start_foreach_batch(
            warnings, self.process, "stagger", checkpoint_dir, interval
        )

    def bursts(self) -> DataFrame:
        """Return the windows that currently contain at least ``min_warnings`` warnings."""
        return self.windows.read().filter(F.col(COUNT_COLUMN) >= self._min_warnings)

    def process(self, warnings: DataFrame, batch: MicroBatch) -> None:
        """Retract and recompute the windows that end after the batch's earliest warning."""
        span = self._moments.append(
            count_warnings_by_timestamp(warnings), batch.number, batch.stream
        )
        if span.earliest is None:
            return
        lookback_start = span.earliest - self._window
        affected_windows = self.windows.read().filter(
            F.col("window_start") > timestamp_literal(lookback_start)
        )
        recompute_starts = affected_windows.groupBy("action").agg(
            F.min("window_start").alias("resume")
        )
        lookback_counts = self._moments.between(
            lookback_start, span.earliest - 1, batch.number - 1
        )
        counts = (
            null_safe_join(lookback_counts, recompute_starts, ["action"])
            .filter(F.col("row_ts") >= F.col("resume"))
            .drop("resume")
            .union(self._moments.between(span.earliest, span.high_mark, batch.number))
            .groupBy("action", "row_ts")
            .agg(F.sum("warnings").alias("warnings"))
        )
        retractions = affected_windows.withColumn(COUNT_COLUMN, -F.col(COUNT_COLUMN))
        self.windows.apply(
            compute_stagger_windows(counts, self._window).union(retractions), batch.name
        )

    @staticmethod
    def _add_up(changes: DataFrame) -> DataFrame:
        agg_exprs = F.sum(COUNT_COLUMN).alias(COUNT_COLUMN), F.max(
            "last_warning"
        ).alias("last_warning")
        return (
            changes.groupBy("action", "window_start")
            .agg(*agg_exprs)
            .filter(F.col(COUNT_COLUMN) != 0)
        )


class EscalationDetector:
    """Appends to ``pairs`` each warning followed by an alert within ``window``.

    Warnings and alerts are joined on user and action.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        window: int = WINDOW,
        warning_markers: Sequence[str] = WARNING_MARKERS,
        alert_markers: Sequence[str] = ALERT_MARKERS,
    ):
        self._markers = warning_markers, alert_markers
        self._window = window
        self._candidates = BatchHistory(
            spark,
            f"{output}/candidates",
            "seq_no bigint, user_id string, action string, arrival_ts timestamp, "
            "warning boolean, alert boolean",
            "arrival_ts",
        )
        self.pairs = BatchTable(
            spark,
            f"{output}/pairs",
            "warning_seq bigint, alert_seq bigint, user_id string, action string, gap_ms bigint",
        )

    def start(
        self, events: DataFrame, checkpoint_dir: str, interval: str = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Consume the warnings and alerts in an event stream."""
        candidates = get_escalation_candidates(events, *self._markers)
        return start_foreach_batch(
            candidates, self.process, "escalation", checkpoint_dir, interval
        )

    def process(self, candidates: DataFrame, batch: MicroBatch) -> None:
        """Write the warning-alert pairs that have at least one event in this batch."""
        span = self._candidates.append(candidates, batch.number, batch.stream)
        if span.earliest is None:
            return
        current = self._candidates.batch(batch.number)
        previous = self._candidates.between(
            span.earliest - self._window, span.latest + self._window, batch.number - 1
        )
        new_alert_pairs = find_escalations(
            current.union(previous), current, self._window
        )
        self.pairs.append(
            new_alert_pairs.union(find_escalations(current, previous, self._window)),
            batch.name,
        )
