"""Parquet tables that write each named batch exactly once.

A batch is written to a hidden staging directory, moved to ``batch=<name>`` and then marked as
committed. These classes therefore never read a partial batch, even on a store without atomic
directory renames, and writers skip batches that already have a commit marker. Each table supports
only one writer at a time.
"""

import re
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall.tables.files import FileSystemClient, parallel_for_each

# Name of the compacted batch that starts a new generation.
_MERGED = "_merged"
# Auto-compaction skips a batch larger than this multiple of all smaller batches combined.
_COMPACTION_SIZE_RATIO = 2


class BatchTable:
    """An append-only table whose directory can be read by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema)
        self._files = FileSystemClient(spark)
        self._files.make_folder(path)

    def folder(self, batch_name: str) -> str:
        """Validate ``batch_name`` and return the path of its directory."""
        if not re.fullmatch(r"[\w.-]+", batch_name, re.ASCII):
            raise ValueError(
                f"Batch names hold only letters, digits, '_', '.' and '-': {batch_name!r}"
            )
        return f"{self.path}/batch={batch_name}"

    def has(self, batch_name: str) -> bool:
        return self._files.is_built(self.folder(batch_name))

    def batches(self) -> list[str]:
        """Return the names of the committed batches."""
        names = self._files.built_folders(self.path)
        return [
            name.removeprefix("batch=") for name in names if name.startswith("batch=")
        ]

    def append(self, df: DataFrame, batch_name: str) -> bool:
        """Append ``df`` unless the batch already exists. Missing columns are filled with nulls."""
        return self._files.build_once(
            self.folder(batch_name), df.to(self.schema).write.parquet
        )

    def read(self, *batch_names: str) -> DataFrame:
        """Read the given batches, or all currently committed batches by default."""
        return _read(
            self.spark, self.schema, map(self.folder, batch_names or self.batches())
        )

    def read_stream(self) -> DataFrame:
        """Stream all existing and future rows. A batch may be split across micro-batches."""
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self.path, recursiveFileLookup=True)


class Quarantine(BatchTable):
    """Low-volume table of rejected rows, rebalanced on write to avoid one small file per task."""

    def append(self, df: DataFrame, batch_name: str) -> bool:
        return super().append(df.hint("rebalance"), batch_name)


class KeyedTable:
    """A merge-on-read table with one row per key, stored as batches of changes.

    Write cost is proportional to the changes, regardless of table size. ``merge_fn`` reduces the
    changes to one row per key and preserves the schema. It must be order-independent and accept
    its own output, because every ``compact_after`` batches the small batches are compacted into
    one, which starts a new generation directory. A large batch is left in place until the changes
    reach a comparable size, so each row is rewritten only a logarithmic number of times.
    :meth:`folders` lists the active directories; the rest are retained for existing readers and
    can be removed by a retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_after: int = 64,
    ):
        self.spark = spark
        self.path = path
        self._schema = schema
        self._merge = merge_fn
        self._compact_after = compact_after
        self._files = FileSystemClient(spark)
        generations = self._files.built_folders(path)
        self._number = max(
            (int(name.removeprefix("generation=")) for name in generations), default=0
        )

    def has(self, batch_name: str) -> bool:
        """Return whether the batch was applied in the current or an earlier generation."""
        return self._generation().has(batch_name) or self._files.exists(
            self._receipt(batch_name)
        )

    def apply(self, changes: DataFrame, batch_name: str) -> bool:
        """Append ``changes`` unless the batch has already been applied."""
        # Finish any interrupted compaction first; otherwise it would omit this batch.
        self._files.finish_building(self._folder(self._number + 1))
        if self.has(batch_name):
            return False
        generation = self._generation()
        generation.append(changes, batch_name)
        if len(generation.batches()) > self._compact_after:
            self._merge_parts(self._small_folders())
        return True

    def folders(self) -> list[str]:
        """Return the active batch directories, relative to the table path."""
        generation = self._generation()
        inherited_dirs = (
            self._files.read_json(f"{generation.path}/_kept.json")
            if self._number
            else []
        )
        current_dirs = map(generation.folder, generation.batches())
        return inherited_dirs + [
            batch_dir.removeprefix(f"{self.path}/") for batch_dir in current_dirs
        ]

    def changes(self) -> DataFrame:
        """Return the stored rows without merging them."""
        return self._rows_in(self.folders())

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes are not visible in the result."""
        batch_dirs = self.folders()
        df = self._rows_in(batch_dirs)
        return df if _is_compacted(batch_dirs) else self._merge(df)

    def compact(self) -> None:
        """Compact the whole table into the next generation, unless it is already compacted."""
        if not _is_compacted(batch_dirs := self.folders()):
            self._merge_parts(batch_dirs)

    def _small_folders(self) -> list[str]:
        sizes = {
            batch_dir: self._files.size(f"{self.path}/{batch_dir}")
            for batch_dir in self.folders()
        }
        candidates = sorted(sizes, key=sizes.get)
        while (
            sizes[candidates[-1]]
            > _COMPACTION_SIZE_RATIO * sum(map(sizes.get, candidates[:-1]))
            > 0
        ):
            candidates.pop()
        return candidates

    def _merge_parts(self, batch_dirs: list[str]) -> None:
        retained_dirs = [
            batch_dir for batch_dir in self.folders() if batch_dir not in batch_dirs
        ]

        def write_generation(staging_dir: str) -> None:
            merged_df = self._merge(self._rows_in(batch_dirs))
            BatchTable(self.spark, staging_dir, self._schema).append(merged_df, _MERGED)
            self._files.write_json(f"{staging_dir}/_kept.json", retained_dirs)

        marker_paths = map(self._receipt, self._generation().batches())
        parallel_for_each(
            lambda marker_path: self._files.write_text(marker_path, ""), marker_paths
        )
        self._files.build_once(self._folder(self._number + 1), write_generation)

    def _rows_in(self, batch_dirs: list[str]) -> DataFrame:
        return _read(
            self.spark,
            self._schema,
            (f"{self.path}/{batch_dir}" for batch_dir in batch_dirs),
        )

    def _generation(self) -> BatchTable:
        while self._files.is_built(self._folder(self._number + 1)):
            self._number += 1
        return BatchTable(self.spark, self._folder(self._number), self._schema)

    def _folder(self, generation_id: int) -> str:
        return f"{self.path}/generation={generation_id}"

    def _receipt(self, batch_name: str) -> str:
        """Return the path of the empty marker file that records a compacted batch as applied."""
        return f"{self.path}/_applied/{batch_name}"


def _read(
    spark: SparkSession, schema: StructType | str, batch_dirs: Iterable[str]
) -> DataFrame:
    return spark.read.schema(schema).parquet(*batch_dirs, recursiveFileLookup=True)


def _is_compacted(batch_dirs: list[str]) -> bool:
    return len(batch_dirs) == 1 and batch_dirs[0].endswith(f"={_MERGED}")
