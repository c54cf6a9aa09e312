"""CSV price averages partitioned by ticker, with a success file in each committed partition."""

import time
import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators.keys import get_last_per_key, null_safe_join
from footfall.tables.files import FileEntry, FileSystemClient, parallel_for_each

SUCCESS_FILE = "_SUCCESS"
COMMIT_DELAY_SECONDS = 60

_COLUMNS = ("ticker", "event_time", "price", "tick_count")
_SCHEMA = "price double, event_time timestamp, tick_count bigint, ticker string"
_CSV_OPTIONS = {
    "header": True,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSS",
    "timeZone": "UTC",
}


class PartitionedTickerSink:
    """A sink that stages files until :meth:`commit`, so CSV readers see only committed data.

    Each staged batch has a marker in ``_pending`` until it is committed. There is one row per
    ticker and window: if a backfill and the stream both produce a window, the row with the higher
    ``tick_count`` is kept.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._files = FileSystemClient(spark)
        self._files.make_folder(path)

    def append(self, averages: DataFrame, batch_name: str) -> bool:
        """Stage ``averages`` for a later commit, unless the batch has already been written."""
        is_new = self._stage(averages, batch_name)
        if not self._files.exists(f"{self.path}/_committed/{batch_name}"):
            self._files.remember(f"{self.path}/_pending/{batch_name}", time.time())
        return is_new

    def commit(self, delay: float = COMMIT_DELAY_SECONDS) -> int:
        """Publish the batches that were staged at least ``delay`` seconds ago.

        Returns the number of batches still pending.
        """
        pending = self._pending()
        while pending and self._files.read_json(pending[0].path) + delay <= time.time():
            marker = pending.pop(0)
            if self._meets_a_backfill(marker.name):
                self._merge_in(marker.name)
            else:
                self._publish(marker.name, self._add_folder)
            self._files.move(
                marker.path, f"{self.path}/_committed/{marker.name}/{uuid.uuid4().hex}"
            )
        return len(pending)

    def commit_all(self, delay: float = COMMIT_DELAY_SECONDS) -> None:
        """Commit each pending batch once its ``delay`` elapses, blocking until none remain."""
        while self.commit(delay):
            time.sleep(min(delay, 1))

    def replace(self, averages: DataFrame) -> None:
        """Overwrite and commit only the partitions of the tickers in ``averages``.

        The previous partitions are kept under ``_replaced``. The stream must not run concurrently.
        """
        batch_name = f"backfill-{uuid.uuid4().hex}"
        self._stage(averages, batch_name)
        if (max_window_end := self._window_end(batch_name, F.max)) is not None:
            self._files.write_text(f"{self.path}/_backfilled/{max_window_end}", "")
        self._publish(batch_name, self._swap_folder)

    def read(self) -> DataFrame:
        """Return ``ticker``, ``event_time``, ``price`` and ``tick_count`` for committed windows."""
        return self._read(self.path)

    def read_pending(self) -> DataFrame:
        """Return the staged but uncommitted windows, with the same schema as :meth:`read`."""
        pending_dfs = (
            self._read(self._staged(marker.name)) for marker in self._pending()
        )
        return reduce(DataFrame.union, pending_dfs, self.read().limit(0))

    def _pending(self) -> list[FileEntry]:
        markers = self._files.entries(f"{self.path}/_pending")
        return sorted(
            (m for m in markers if not m.name.startswith("_")), key=lambda m: m.modified
        )

    def _meets_a_backfill(self, batch_name: str) -> bool:
        backfill_ends = [
            int(entry.name) for entry in self._files.entries(f"{self.path}/_backfilled")
        ]
        min_window_end = self._window_end(batch_name, F.min) if backfill_ends else None
        return min_window_end is not None and min_window_end <= max(backfill_ends)

    def _merge_in(self, batch_name: str) -> None:
        """Merge the batch's windows into the table by rewriting the affected ticker partitions."""
        staged_df = self._read(self._staged(batch_name))
        existing_df = null_safe_join(
            self.read(), staged_df.select("ticker").distinct(), ["ticker"], "left_semi"
        )
        merged_df = get_last_per_key(
            existing_df.union(staged_df),
            ["ticker", "event_time"],
            ["tick_count", "price"],
        )
        self._stage(merged_df, f"{batch_name}-merged")
        self._publish(f"{batch_name}-merged", self._swap_folder)

    def _stage(self, averages: DataFrame, batch_name: str) -> bool:
        df = averages.select("price", "event_time", "tick_count", "ticker")
        # Skew is not a concern: even a high-volume ticker has only one row per window.
        sorted_df = df.repartition("ticker").sortWithinPartitions(
            "ticker", "event_time"
        )
        writer = sorted_df.write.partitionBy("ticker").options(**_CSV_OPTIONS)
        return self._files.build_once(self._staged(batch_name), writer.csv)

    def _publish(self, batch_name: str, move_fn: Callable[[FileEntry], None]) -> None:
        def publish_partition(partition: FileEntry) -> None:
            move_fn(partition)
            self._files.write_text(f"{self.path}/{partition.name}/{SUCCESS_FILE}", "")

        staged = self._files.entries(self._staged(batch_name))
        parallel_for_each(
            publish_partition,
            [entry for entry in staged if entry.name.startswith("ticker=")],
        )

    def _add_folder(self, staged: FileEntry) -> None:
        self._files.move_into(staged.path, f"{self.path}/{staged.name}")

    def _swap_folder(self, staged: FileEntry) -> None:
        live_dir = f"{self.path}/{staged.name}"
        batch_name = staged.path.split("/")[-2]
        backup_dir = f"{self.path}/_replaced/{batch_name}/{staged.name}"
        swap_marker = f"{staged.path}/.swapping"
        # The marker records a finished backup, so a resumed swap does not move the new files out.
        if not self._files.exists(swap_marker):
            self._files.move_into(live_dir, backup_dir)
            self._files.write_text(swap_marker, "")
        self._add_folder(staged)

    def _window_end(
        self, batch_name: str, agg_fn: Callable[[Column], Column]
    ) -> int | None:
        return (
            self._read(self._staged(batch_name))
            .agg(agg_fn(F.unix_micros("event_time")))
            .first()[0]
        )

    def _staged(self, batch_name: str) -> str:
        return f"{self.path}/_written/{batch_name}"

    def _read(self, directory: str) -> DataFrame:
        return (
            self.spark.read.schema(_SCHEMA)
            .options(**_CSV_OPTIONS)
            .csv(directory)
            .select(*_COLUMNS)
        )
