"""Recovery of quarantined events whose timestamp field is createdTime instead of createdAt."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.columns import let, evaluate_once, quoted
from footfall.functions.json_objects import extract_json_fields
from footfall.functions.text import clean_text, repair_utf8
from footfall.operators.keys import null_safe_join
from footfall.schemas import CREATED_TIME_FIELD
from footfall.tables.batches import BatchTable
from footfall.tables.files import FileSystemClient, parallel_for_each
from footfall.warehouse.loads import JsonLoader
from footfall.warehouse.table import first_violation


class QuarantineRepair:
    """Reparses a ``loader``'s quarantined records and loads those that now pass validation.

    Each run first persists a manifest of its quarantine batches, then stages the reparsed records
    in ``readings``. The new table rows and the new quarantine batch are both derived from that
    state, so the next run resumes an interrupted one without loading duplicates. Processed batches
    are moved to ``_repaired``. Files that failed as a whole are not recovered, so their records
    remain quarantined.
    """

    def __init__(self, loader: JsonLoader):
        self._loader = loader
        self._files = FileSystemClient(loader.table.spark)
        self._folder = f"{loader.quarantine.path}/_repaired"
        columns_ddl = ", ".join(
            f"{quoted(field.column)} string" for field in loader.table.fields()
        )
        self.readings = BatchTable(
            loader.table.spark,
            f"{self._folder}/readings",
            f"file_path string, outcome string, {columns_ddl}, reason string, raw binary",
        )

    def repair(self) -> DataFrame:
        """Repair all pending batches and return the reprocessed records with their ``outcome``."""
        # The ledger is written last, so it only contains batches whose load has completed.
        pending_batches = set(self._loader.quarantine.batches()) & set(
            self._loader.ledger.batches()
        )
        completed_runs = []
        for run_id in (f"repair-{number}" for number in count(1)):
            manifest_path = f"{self._folder}/{run_id}/batches.json"
            done_marker = f"{self._folder}/{run_id}/done"
            if not pending_batches and not self._files.exists(manifest_path):
                break
            batches = self._files.remember(manifest_path, sorted(pending_batches))
            pending_batches -= set(batches)
            if not self._files.exists(done_marker):
                self._run(run_id, batches)
                self._files.write_text(done_marker, "")
                completed_runs.append(run_id)
        reparsed_df = (
            self.readings.read(*completed_runs)
            if completed_runs
            else self.readings.read().limit(0)
        )
        return reparsed_df.dropna(subset="outcome").drop("reason", "raw")

    def _run(self, run_id: str, batches: list[str]) -> None:
        quarantine = self._loader.quarantine
        if not self.readings.has(run_id):
            self.readings.append(self._read_again(batches), run_id)
        reparsed_df = self.readings.read(run_id)
        self._loader.table.append(reparsed_df.filter(F.col("reason").isNull()), run_id)
        quarantine.append(reparsed_df.filter(F.col("reason").isNotNull()), run_id)

        def archive_batch(batch: str) -> None:
            self._files.move_into(
                quarantine.folder(batch), f"{self._folder}/{run_id}/{batch}"
            )

        parallel_for_each(archive_batch, batches)

    def _read_again(self, batches: list[str]) -> DataFrame:
        fields = self._loader.table.fields()
        ledger_df = self._loader.ledger.read(*batches)
        failed_files = ledger_df.filter(F.col("status") == "failed").select(
            "file_path", "status"
        )
        rejected_df = null_safe_join(
            self._loader.quarantine.read(*batches), failed_files, ["file_path"], "left"
        )
        is_repairable = (F.col("reason") != "bad_line") & F.col("status").isNull()
        parsed_fields = let(
            repair_utf8(F.col("raw")),
            lambda text: extract_json_fields(
                text, [*fields, CREATED_TIME_FIELD], ignore_case=True
            ),
        )
        parsed_df = rejected_df.select(
            "*", evaluate_once(F.when(is_repairable, parsed_fields)).alias("_texts")
        )
        timestamped_df = parsed_df.select("*", "_texts.*").withColumn(
            "created_at", F.coalesce("created_at", CREATED_TIME_FIELD.column)
        )
        cleaned_df = timestamped_df.withColumns(
            {
                field.column: clean_text(F.col(quoted(field.column)), field.width)
                for field in fields
            }
        )
        outcome = F.when(first_violation(fields).isNull(), "recovered").otherwise(
            "incomplete"
        )
        return cleaned_df.withColumns(
            {
                "outcome": F.when(is_repairable, outcome),
                "reason": F.when(is_repairable, first_violation(fields)).otherwise(
                    F.col("reason")
                ),
            }
        )
