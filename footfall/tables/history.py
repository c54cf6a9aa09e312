"""File-backed history of a streaming job's rows, indexed by time range.

Spark's state store evicts state older than the watermark, so rows that arrive later are dropped.
Jobs that must count every row keep a history instead. A micro-batch reads only the earlier batches
that overlap its own time range, so its cost does not grow with the size of the history.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import timestamp_literal
from footfall.session import create_local_df
from footfall.tables.batches import BatchTable
from footfall.tables.files import FileSystemClient


@dataclass(frozen=True)
class BatchTimeRange:
    """A batch's min and max timestamps, and the high-water mark of all batches up to it.

    Timestamps are in microseconds since the epoch, or None if there are no rows.
    ``reaches_further`` is a skip pointer to the nearest earlier batch with a greater max timestamp,
    or -1 if there is none. It lets a search skip the batches in between.
    """

    earliest: int | None = None
    latest: int | None = None
    high_mark: int | None = None
    reaches_further: int = -1


class BatchHistory:
    """Stores one stream's batches, numbered from 0 and indexed by ``time_column``."""

    def __init__(self, spark: SparkSession, path: str, schema: str, time_column: str):
        self._path = path
        self._rows = BatchTable(spark, f"{path}/rows", schema)
        self._no_rows = create_local_df(spark, [], schema)
        self._spans = f"{path}/spans"
        self._clock = time_column
        self._files = FileSystemClient(spark)

    def append(self, df: DataFrame, batch_id: int, stream_id: str) -> BatchTimeRange:
        """Idempotently store batch ``batch_id`` and return its time range."""
        owner_id = self._files.remember(f"{self._path}/stream.json", stream_id)
        if owner_id != stream_id:
            raise ValueError(
                f"{self._path} belongs to {owner_id}; use that stream's restart folder."
            )
        if not self._files.exists(self._span_file(batch_id)):
            self._rows.append(df, str(batch_id))
            micros = F.unix_micros(self._clock)
            earliest, latest = (
                self.batch(batch_id).agg(F.min(micros), F.max(micros)).first()
            )
            max_times = [
                ts
                for ts in (latest, self.span(batch_id - 1).high_mark)
                if ts is not None
            ]
            skip_to_id = (
                batch_id - 1
                if latest is None
                else self._reaching(latest + 1, batch_id - 1)
            )
            time_range = BatchTimeRange(
                earliest, latest, max(max_times, default=None), skip_to_id
            )
            self._files.write_json(self._span_file(batch_id), asdict(time_range))
        return self.span(batch_id)

    def span(self, batch_id: int) -> BatchTimeRange:
        """Return the batch's time range, or an empty range for -1 (before the first batch)."""
        return (
            BatchTimeRange(**self._files.read_json(self._span_file(batch_id)))
            if batch_id >= 0
            else BatchTimeRange()
        )

    def last_number(self) -> int:
        """Return the ID of the latest complete batch, or -1 if there is none."""
        names = (
            entry.name.removesuffix(".json")
            for entry in self._files.entries(self._spans)
        )
        return max((int(name) for name in names if name.isdigit()), default=-1)

    def batch(self, batch_id: int) -> DataFrame:
        """Read the rows of batch ``batch_id``."""
        return self._rows.read(str(batch_id))

    def between(self, start: int, end: int, through: int) -> DataFrame:
        """Read the rows from ``start`` to ``end``, inclusive, in batches up to ``through``."""
        overlapping_batches, batch_id = [], through
        while (batch_id := self._reaching(start, batch_id)) >= 0:
            if self.span(batch_id).earliest <= end:
                overlapping_batches.append(str(batch_id))
            batch_id -= 1
        if not overlapping_batches:
            return self._no_rows
        in_range = F.col(self._clock).between(
            timestamp_literal(start), timestamp_literal(end)
        )
        return self._rows.read(*overlapping_batches).filter(in_range)

    def _reaching(self, min_ts: int, batch_id: int) -> int:
        """Find the latest batch up to ``batch_id`` with a row at or after ``min_ts``, or -1."""
        while batch_id >= 0 and (
            (time_range := self.span(batch_id)).latest is None
            or time_range.latest < min_ts
        ):
            batch_id = time_range.reaches_further
        return batch_id

    def _span_file(self, batch_id: int) -> str:
        return f"{self._spans}/{batch_id}.json"
