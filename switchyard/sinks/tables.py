"""Table sinks: changelogs of upsert tables, checked loads and split outputs.

A streaming aggregate in update mode emits, per micro-batch, the new value of
every key that changed. ``changelog_writer`` stores each batch in a folder of
its own, below one for its streaming query, so a stream that starts over with a new
checkpoint adds to the table instead of meeting folders of the same numbers.
``replay_changelog`` rebuilds the table by keeping each key's row from the
latest batch. Every eighth batch also merges the last eight into one folder,
every sixty-fourth those folders, and so on, so a reader opens few folders however
long a stream has run. ``compact_changelog`` merges everything up to now. Rows are whole values (totals, latest
rows), never deltas, so a retried batch can only repeat rows, which replay
absorbs. No writer here deletes anything.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from switchyard.operators.messages import latest_by_key

RUN_COLUMN = "run"
BATCH_COLUMN = "batch_id"
SNAPSHOTS = "_compacted"
MERGED = "_merged"
MERGED_AT_ONCE = 8


def is_committed(spark: SparkSession, folder: str) -> bool:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder + "/_SUCCESS")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(path)


def folders_in(spark: SparkSession, path: str, prefix: str = "") -> list[str]:
    """Names in ``path`` that start with ``prefix``; none where the path doesn't exist."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(root)] if fs.exists(root) else []
    return [name for name in names if name.startswith(prefix)]


def batch_folder(spark: SparkSession, path: str, batch_id: int) -> str:
    """Where the streaming query that calls this keeps a micro-batch: ``run=<n>-<query id>/batch_id=<id>``.

    A query keeps its id as long as it keeps its checkpoint; ``n`` counts the queries that wrote here.
    """
    query = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
    if query is None:
        raise ValueError("a batch folder belongs to a running streaming query")
    runs = folders_in(spark, path, f"{RUN_COLUMN}=")
    own = [run for run in runs if run.endswith(query)]
    run = own[0] if own else f"{RUN_COLUMN}={len(runs):06d}-{query}"
    return os.path.join(path, run, f"{BATCH_COLUMN}={batch_id}")


def latest_committed(spark: SparkSession, path: str) -> tuple[str, int] | None:
    """Run and number of the latest complete batch below ``path``."""
    for run in sorted(folders_in(spark, path, f"{RUN_COLUMN}="), reverse=True):
        numbers = [int(name.split("=", 1)[1]) for name in folders_in(spark, os.path.join(path, run), f"{BATCH_COLUMN}=")]
        for number in sorted(numbers, reverse=True):
            if is_committed(spark, os.path.join(path, run, f"{BATCH_COLUMN}={number}")):
                return run.split("=", 1)[1], number
    return None


def run_only(batch: DataFrame) -> None:
    """Run a micro-batch that an earlier attempt has written but not committed, so that its state is saved."""
    batch.write.format("noop").mode("overwrite").save()


def changelog_writer(path: str, keys: Sequence[str] | None = None, rerun: bool = True) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that stores each batch's changed rows once.

    With the table's ``keys``, older batches are merged while the stream runs.
    A batch that is stored already is run again to save its state, unless ``rerun`` is off
    because another writer of the same batch does so.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        folder = batch_folder(spark, path, batch_id)
        if not is_committed(spark, folder):
            batch.write.mode("append").parquet(folder)
        elif rerun:
            run_only(batch)
        if keys:
            merge_batches(spark, path, folder.split("/")[-2], batch_id, keys)
    return write


def merge_batches(spark: SparkSession, path: str, run: str, batch_id: int, keys: Sequence[str]) -> None:
    """Merge the folders that batch ``batch_id`` completes: eight batches, eight such merges, and so on."""
    width = MERGED_AT_ONCE
    while (batch_id + 1) % width == 0:
        start = batch_id + 1 - width
        target = f"{path}/{MERGED}/{run}/span={start}-{batch_id + 1}"
        if not is_committed(spark, target):
            last = latest_by_key(_read_folders(spark, path, run_folders(spark, path, run, start)), list(keys), [RUN_COLUMN, BATCH_COLUMN])
            last.withColumnsRenamed({RUN_COLUMN: "of_run", BATCH_COLUMN: "of_batch"}).write.mode("append").parquet(target)
        width *= MERGED_AT_ONCE


def run_folders(spark: SparkSession, path: str, run: str, start: int = 0) -> list[str]:
    """The fewest complete folders that hold a run's batches from ``start`` on."""
    numbers = sorted(int(name.split("=")[1]) for name in folders_in(spark, f"{path}/{run}", f"{BATCH_COLUMN}="))
    if numbers and not is_committed(spark, f"{path}/{run}/{BATCH_COLUMN}={numbers[-1]}"):
        numbers.pop()  # being written, or left by a crash and written again later
    spans: dict[int, list[int]] = {}
    for name in folders_in(spark, f"{path}/{MERGED}/{run}", "span="):
        first, end = map(int, name.split("=")[1].split("-"))
        spans.setdefault(first, []).append(end)
    folders, upto = [], start
    for number in numbers:
        if number < upto:
            continue
        merged = [f"{path}/{MERGED}/{run}/span={number}-{end}" for end in sorted(spans.get(number, []), reverse=True)]
        chosen = next((folder for folder in merged if is_committed(spark, folder)), None)
        folders.append(chosen or f"{path}/{run}/{BATCH_COLUMN}={number}")
        upto = int(chosen.rsplit("-", 1)[1]) if chosen else number + 1
    return folders


def _read_folders(spark: SparkSession, path: str, folders: list[str]) -> DataFrame:
    """Rows of batches and merged batches with the run and batch that wrote them."""
    merged = [folder for folder in folders if f"/{MERGED}/" in folder]
    single = [folder for folder in folders if folder not in merged]
    parts = []
    if single:
        log = spark.read.option("basePath", path).parquet(*single)
        parts.append(log.withColumns({RUN_COLUMN: F.col(RUN_COLUMN).cast("string"), BATCH_COLUMN: F.col(BATCH_COLUMN).cast("long")}))
    if merged:
        parts.append(spark.read.parquet(*merged).withColumnsRenamed({"of_run": RUN_COLUMN, "of_batch": BATCH_COLUMN}))
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def has_rows(spark: SparkSession, path: str) -> bool:
    """Whether a changelog has a complete batch yet."""
    return latest_committed(spark, path) is not None


def _position() -> Column:
    return F.struct(F.col(RUN_COLUMN).cast("string"), F.col(BATCH_COLUMN).cast("long"))


def changes_since_compaction(spark: SparkSession, path: str) -> DataFrame:
    """The latest complete snapshot of a changelog, if there is one, and all later changes."""
    runs = sorted(folders_in(spark, path, f"{RUN_COLUMN}="))
    done = latest_committed(spark, f"{path}/{SNAPSHOTS}")
    if done is None:
        return _read_folders(spark, path, [folder for run in runs for folder in run_folders(spark, path, run)])
    run, batch_id = done
    snapshot = spark.read.parquet(f"{path}/{SNAPSHOTS}/{RUN_COLUMN}={run}/{BATCH_COLUMN}={batch_id}").withColumnsRenamed(
        {"of_run": RUN_COLUMN, "of_batch": BATCH_COLUMN})
    own = f"{RUN_COLUMN}={run}"
    folders = [folder for later in runs if later >= own for folder in run_folders(spark, path, later, batch_id + 1 if later == own else 0)]
    return _read_folders(spark, path, folders).unionByName(snapshot) if folders else snapshot


def replay_changelog(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The table a changelog describes: each key's row from its latest batch."""
    log = changes_since_compaction(spark, path)
    values = [c for c in log.columns if c not in keys and c not in (RUN_COLUMN, BATCH_COLUMN)]
    return latest_by_key(log, list(keys), [RUN_COLUMN, BATCH_COLUMN], values)


def compact_changelog(spark: SparkSession, path: str, keys: Sequence[str]) -> None:
    """Write each key's last change as a snapshot, from which later replays start.

    Readers take a snapshot only once it is complete, so the table stays whole
    if this breaks off. The batches it covers are no longer read and may be
    removed by the storage's own retention rules. Batches written meanwhile are left for the next time.
    """
    upto = latest_committed(spark, path)
    target = f"{path}/{SNAPSHOTS}/{RUN_COLUMN}={upto[0]}/{BATCH_COLUMN}={upto[1]}" if upto else None
    if target is None or is_committed(spark, target):
        return
    log = changes_since_compaction(spark, path).where(
        _position() <= F.struct(F.lit(upto[0]), F.lit(upto[1]).cast("long")))
    last = latest_by_key(log, list(keys), [RUN_COLUMN, BATCH_COLUMN])
    last.withColumnsRenamed({RUN_COLUMN: "of_run", BATCH_COLUMN: "of_batch"}).write.mode("append").parquet(target)


def write_split(df: DataFrame, path: str, is_clean: str, clean: str = "clean", rejected: str = "quarantine") -> None:
    """Write clean and rejected rows apart, in one pass: ``<path>/kind=clean|quarantine``."""
    kind = F.when(F.col(is_clean), F.lit(clean)).otherwise(F.lit(rejected))
    df.withColumn("kind", kind).drop(is_clean).write.mode("append").partitionBy("kind").parquet(path)


def write_by_column(df: DataFrame, path: str, column: str, tasks_per_value: int = 8) -> None:
    """Append rows under ``<path>/<column>=<value>``, one folder per value (such as a routed topic).

    Rows of one value are written by at most ``tasks_per_value`` tasks, which
    keeps files few and still spreads a value that most rows share.
    """
    spread = F.pmod(F.xxhash64(*[c for c in df.columns if c != column]), F.lit(tasks_per_value))
    df.repartition(column, spread).write.mode("append").partitionBy(column).parquet(path)


def load_checked(df: DataFrame, table: str, violations: DataFrame) -> None:
    """Point catalog view ``table`` at a new copy of ``df``, only when every violation count is zero.

    ``violations`` has ``rule, violations`` rows; it is tiny, so it is
    collected to decide. The copy is complete before the view changes, so on
    any violation, and if writing fails, readers keep the rows they had.
    """
    broken = {r["rule"]: r["violations"] for r in violations.collect() if r["violations"]}
    if broken:
        raise ValueError(f"load of {table} refused: {broken}")
    copy = f"{table}_{uuid.uuid4().hex}"
    df.write.saveAsTable(copy)
    df.sparkSession.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT * FROM {copy}")


def landed_rows(spark: SparkSession, path: str) -> DataFrame:
    """All rows of a table that keeps every batch in a folder of its own, without batches that broke off."""
    runs = sorted(folders_in(spark, path, f"{RUN_COLUMN}="))
    return _read_folders(spark, path, [folder for run in runs for folder in run_folders(spark, path, run)]).drop(RUN_COLUMN, BATCH_COLUMN)
