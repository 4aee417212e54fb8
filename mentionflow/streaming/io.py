"""Stream sources, versioned batch outputs and run helpers."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from mentionflow.session import use_utc
from mentionflow.sources.tables import table_path

BATCH = "batch_id"


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files of table `name` under folder `base`.

    The table may be one file or a folder of part files, to which more may come. The schema is
    taken from the table and fixed, as file streams require.
    """
    use_utc(spark)
    path = table_path(base, name)
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, since file streams take a plain path for a folder.
    return reader.parquet(path.removesuffix("t") + "[t]")


def stream_folder(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None,
                  fmt: str = "parquet") -> DataFrame:
    """A stream of the files landing in folder `path`, in the given format."""
    use_utc(spark)
    reader = spark.readStream.schema(schema).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


# --- versioned outputs: a folder per batch, and a pointer to the newest -------------------
#
# Besides its data, every version has a manifest that names the version before it. A small file
# beside the versions names the newest one. So a batch finds what came before it by reading two or
# three small files, however many batches there were.

NEWEST = ("_newest-0", "_newest-1")


def _read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    p, fs = _fs(spark, path)
    stream = fs.create(p, True)
    stream.write(text.encode())
    stream.close()


def version_path(path: str, batch_id: int) -> str:
    return f"{path}/{BATCH}={batch_id}"


def _pointers(spark: SparkSession, path: str) -> list[int]:
    """What the two pointer files say; -1 for a missing or half-written one."""
    texts = [_read_text(spark, f"{path}/{name}") for name in NEWEST]
    return [int(text) if text and text.endswith("\n") else -1 for text in texts]


def manifest(spark: SparkSession, path: str, batch_id: int) -> dict:
    """What is known about a version: `before`, the version before it, `parts` and `note`."""
    return json.loads(_read_text(spark, f"{version_path(path, batch_id)}/_manifest"))


def newest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The newest complete version, or the newest one before `before`."""
    newest = max(_pointers(spark, path))
    version = newest if newest >= 0 else None
    while version is not None and before is not None and version >= before:
        version = manifest(spark, path, version)["before"]
    return version


def _commit(spark: SparkSession, path: str, batch_id: int, before: int | None, parts: dict | None, note: dict | None) -> None:
    text = json.dumps({"before": before, "parts": parts or {}, "note": note or {}})
    _write_text(spark, f"{version_path(path, batch_id)}/_manifest", text)
    pointers = _pointers(spark, path)
    if batch_id > max(pointers):
        # The older pointer is replaced, so that one stays whole if this is interrupted.
        _write_text(spark, f"{path}/{NEWEST[pointers.index(min(pointers))]}", f"{batch_id}\n")


def read_note(spark: SparkSession, path: str, before: int | None = None) -> dict:
    """The note kept with the newest version (before `before`), empty if there is none."""
    version = newest_version(spark, path, before)
    return {} if version is None else manifest(spark, path, version)["note"]


def write_version(df: DataFrame, path: str, batch_id: int, note: dict | None = None) -> None:
    """Write (or rewrite, on a retry) the output of one batch, with a few plain values as a note."""
    before = newest_version(df.sparkSession, path, batch_id)
    df.write.mode("overwrite").parquet(version_path(path, batch_id))
    _commit(df.sparkSession, path, batch_id, before, None, note)


def read_version(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(version_path(path, batch_id))


def read_latest(spark: SparkSession, path: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest version, where a new reader starts, or the newest before `before`; empty if there is none."""
    version = newest_version(spark, path, before)
    return spark.createDataFrame([], schema) if version is None else read_version(spark, path, version, schema)


def read_previous(spark: SparkSession, path: str, batch_id: int, schema: str) -> DataFrame:
    """The last version before `batch_id`, or an empty frame."""
    return read_latest(spark, path, schema, batch_id)


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of all complete versions, which takes longer the more there are."""
    p, fs = _fs(spark, path)
    if not fs.exists(p):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    newest = max(_pointers(spark, path))
    return sorted(v for v in (int(n.split("=", 1)[1]) for n in names if n.startswith(f"{BATCH}=")) if v <= newest)


def read_all_versions(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every complete batch output under `path`, with its batch id."""
    versions = committed_versions(spark, path)
    if not versions:
        return spark.createDataFrame([], f"{schema}, {BATCH} int")
    return spark.read.schema(schema).option("basePath", path).parquet(*[version_path(path, v) for v in versions])


# --- partitioned versions: a batch rewrites only the partitions it touches ---------------

PART = "_part"
#: Partition folders written since this process started. Only these are removed once they are out of date.
_WRITTEN: set[str] = set()


def _folder(path: str, value: str, version: int) -> str:
    return f"{version_path(path, version)}/{PART}={value}"


def write_partitions(df: DataFrame, path: str, batch_id: int, part: str, keep: Callable[[str], bool] = lambda value: True,
                     note: dict | None = None) -> None:
    """Write one batch's rewritten partitions, a folder per value of column `part`.

    `part` must hold plain file-name text (for example `yyyyMMdd`); it becomes the folder name and is
    not stored in the files. A partition is written as few files, however many tasks hold its rows.
    All other partitions stay in the table as they are, unless `keep` rejects their value. Folders
    that the last three versions don't need are removed if they were written by this run.
    """
    spark = df.sparkSession
    before = newest_version(spark, path, batch_id)
    known = {} if before is None else manifest(spark, path, before)
    renamed = df.withColumnRenamed(part, PART).hint("rebalance", PART)
    renamed.write.mode("overwrite").partitionBy(PART).parquet(version_path(path, batch_id))
    p, fs = _fs(spark, version_path(path, batch_id))
    names = [status.getPath().getName() for status in fs.listStatus(p) if status.isDirectory()]
    own = {name.split("=", 1)[1]: batch_id for name in names if name.startswith(f"{PART}=")}
    parts = {value: version for value, version in known.get("parts", {}).items() if keep(value)} | own
    _commit(spark, path, batch_id, before, parts, note)
    _WRITTEN.update(_folder(path, value, batch_id) for value in own)
    _remove_outdated(spark, path, batch_id)


def _remove_outdated(spark: SparkSession, path: str, version: int | None, kept: int = 3) -> None:
    """Remove what the version after the newest `kept` ones needs and these don't."""
    needed: set[tuple[str, int]] = set()
    for _ in range(kept):
        if version is None:
            return
        known = manifest(spark, path, version)
        needed |= known["parts"].items()
        version = known["before"]
    for value, written in ({} if version is None else manifest(spark, path, version)["parts"]).items() - needed:
        if (folder := _folder(path, value, written)) in _WRITTEN:
            old, fs = _fs(spark, folder)
            fs.delete(old, True)
            _WRITTEN.discard(folder)


def read_partitions(spark: SparkSession, path: str, schema: str, values: set[str] | Callable[[str], bool] | None = None,
                    before: int | None = None) -> DataFrame:
    """The table as of the versions before `before` (all, if None), optionally only the partitions in `values` or for which it holds."""
    version = newest_version(spark, path, before)
    parts = {} if version is None else manifest(spark, path, version)["parts"]
    wanted = values if callable(values) else lambda value: values is None or value in values
    chosen = [_folder(path, value, v) for value, v in parts.items() if wanted(value)]
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)


def release(df: DataFrame, path: str, batch_id: int) -> None:
    """Add a batch's output to a folder that another stream reads, whole and only once.

    The files are written elsewhere and then moved in one step. A repeated batch that was released before is left as it is.
    """
    spark = df.sparkSession
    target, fs = _fs(spark, version_path(path, batch_id))
    if fs.exists(target):
        return
    df.write.mode("overwrite").parquet(version_path(f"{path}/_incoming", batch_id))
    source, _ = _fs(spark, version_path(f"{path}/_incoming", batch_id))
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def stream_released(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of what `release` adds to a folder."""
    return stream_folder(spark, version_path(path, "*"), schema, max_files_per_trigger)


def run_available(query: StreamingQuery) -> None:
    """Wait until a query started with `availableNow` has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def foreach_batch(stream: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append", every: str | None = None) -> StreamingQuery:
    """Start `fn` over every micro-batch, checkpointed at `checkpoint`.

    The query ends when the input is used up. With `every`, an interval such as "10 seconds", it
    goes on looking for new input that often until it is stopped.
    """
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
