"""Read raw JSON files, optionally compressed, as rows of path, modification time and content."""

from codecs import BOM_UTF8
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import session_setting, get_shuffle_partitions
from footfall.sources.feeds import NO_FILE_AGE_LIMIT_OPTIONS, literal_path
from footfall.tables.files import FileSystemClient

_TEXT_SCHEMA = "value string"
# Maximum bytes of compressed JSON that a single task should parse.
_TASK_BYTES = 32 * 1024 * 1024
# With the byte-order mark (BOM) as line separator, a file that starts with one has an empty first
# line. Lines over the length limit are skipped without being buffered.
_BOM_PROBE_OPTIONS = {
    "lineSep": "\ufeff",
    "mapreduce.input.linerecordreader.line.maxlength": 4,
}


def read_whole_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read each file matching ``pattern`` as one ``file_path``, ``modified_ts``, ``content`` row.

    The compression codec is inferred from the extension. Intended for size-bounded archive files.
    """
    return _to_file_rows(
        spark.read.schema(_TEXT_SCHEMA).text(
            folder, wholetext=True, **_file_lookup_options(pattern)
        )
    )


def stream_whole_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Stream the same rows as :func:`read_whole_files`, processing each path once."""
    reader = spark.readStream.schema(_TEXT_SCHEMA).options(**NO_FILE_AGE_LIMIT_OPTIONS)
    return _to_file_rows(
        reader.text(folder, wholetext=True, **_file_lookup_options(pattern))
    )


def read_file_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Read one row per line, so that files of any size can be parsed in parallel.

    The schema matches :func:`read_whole_files`. Each file also gets an empty placeholder row, so
    empty files still appear in load reports. Spark's line reader strips a leading BOM, which is
    restored here so that load results match those of a whole-file read.
    """

    def read_text(**options: object) -> DataFrame:
        return (
            spark.read.schema(_TEXT_SCHEMA)
            .options(**_file_lookup_options(pattern), **options)
            .text(folder)
        )

    text = read_text(lineSep="\n")
    if pattern.endswith(".gz"):
        lines_df = _read_compressed_lines(text, read_text(**_BOM_PROBE_OPTIONS))
    else:
        lines_df = _read_uncompressed_lines(text)
    # Normalize URIs without a host: the file listing returns file:///a, but the reader file:/a.
    placeholder_df = _list_input_files(text).select(
        F.regexp_replace("value", r"\A(\w+):///", "$1:/").alias("file_path"),
        F.lit(b"").alias("content"),
    )
    return lines_df.unionByName(placeholder_df, allowMissingColumns=True)


def list_hidden_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List files matching ``pattern`` that Spark skips because they start with '_' or '.'."""
    fs = FileSystemClient(spark)
    dir_glob = literal_path(folder)
    hidden_paths = []
    while fs.any_matches(f"{dir_glob}/*"):
        hidden_paths += fs.matching(f"{dir_glob}/[_.]{pattern}")
        dir_glob += "/[^_.]*"
    return hidden_paths


@contextmanager
def even_file_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune file partitioning to balance parsing cost across tasks.

    Spark's defaults suit Parquet. They limit a task to 32 files, however small, yet can assign it
    enough compressed JSON to take minutes to parse.
    """
    min_partitions = str(2 * spark.sparkContext.defaultParallelism)
    with (
        session_setting(spark, "spark.sql.files.openCostInBytes", "8k"),
        session_setting(spark, "spark.sql.files.maxPartitionBytes", str(_TASK_BYTES)),
        session_setting(spark, "spark.sql.files.minPartitionNum", min_partitions),
    ):
        yield


def filter_by_suffix(files_df: DataFrame, suffix: str) -> DataFrame:
    """Keep the files whose path ends with ``suffix``."""
    return files_df.filter(F.col("file_path").endswith(suffix))


def _read_compressed_lines(text: DataFrame, bom_probe_df: DataFrame) -> DataFrame:
    """Read lines from gzip files, repartitioning those of large files for parallel parsing.

    Gzip is not splittable, so each file is decompressed by a single task. The rare files that start
    with a BOM are read whole instead.
    """
    spark = text.sparkSession
    metadata = F.col("_metadata")
    bom_paths_df = bom_probe_df.filter(F.col("value") == "").select(
        metadata["file_path"]
    )
    with even_file_tasks(spark):
        bom_paths = sorted({path for (path,) in bom_paths_df.collect()})
    bom_files_df = spark.read.schema(_TEXT_SCHEMA).text(
        [literal_path(unquote(p)) for p in bom_paths], wholetext=True
    )
    no_bom_df = text.filter(~metadata["file_path"].isin(bom_paths))
    is_oversized = metadata["file_size"] > _TASK_BYTES
    repartitioned_df = _to_file_rows(no_bom_df.filter(is_oversized)).repartition(
        get_shuffle_partitions(spark)
    )
    return (
        _to_file_rows(no_bom_df.filter(~is_oversized))
        .union(repartitioned_df)
        .union(_to_file_rows(bom_files_df))
    )


def _read_uncompressed_lines(text: DataFrame) -> DataFrame:
    """Read lines from splittable, uncompressed files, restoring any stripped BOM as an extra row.

    If a file's lines add up to fewer bytes than its size, the reader stripped a BOM.
    """
    lines_df = _to_file_rows(text, "_metadata.file_size")
    bytes_read_df = lines_df.groupBy("file_path", "modified_ts", "file_size").agg(
        F.sum(F.length("content") + 1).alias("bytes")
    )
    bom_files_df = bytes_read_df.filter(F.col("bytes") < F.col("file_size"))
    bom_rows_df = bom_files_df.select("file_path", "modified_ts", F.lit(BOM_UTF8))
    return lines_df.drop("file_size").union(bom_rows_df)


def _list_input_files(rows: DataFrame) -> DataFrame:
    """Return the input file paths of ``rows`` as a DataFrame, without copying them into Python.

    Uses the file listing because a scan would omit zero-byte files.
    """
    spark = rows.sparkSession
    jvm = spark.sparkContext._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        rows._jdf.inputFiles()
    )
    jvm_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(jvm_dataset.toDF(), spark)


def _file_lookup_options(pattern: str) -> dict:
    return {"pathGlobFilter": pattern, "recursiveFileLookup": True}


def _to_file_rows(text: DataFrame, *extra_columns: str) -> DataFrame:
    # The text reader does not decode its input, so invalid UTF-8 is preserved byte for byte.
    return text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("modified_ts"),
        F.col("value").cast("binary").alias("content"),
        *extra_columns,
    )
