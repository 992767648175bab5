"""Incremental ingest of report versions with Structured Streaming.

Report versions arrive as Parquet files in a landing folder, in any order and any batch size, and
late versions (even years after the incident) must still count. Two streaming queries share the
source:

* quarantine: invalid rows, with their reason, appended to a Parquet sink (exactly-once through the
  file sink's log);
* curated: the valid rows of each micro-batch are written to a log under the batch's id, overwriting
  that batch's folder, so a replayed batch replaces itself.

A version may arrive at any time and must never be dropped, so streaming state would hold every report
for good. The queries therefore keep none. :func:`curated_view` picks the current row of each report from
the log, starting from the latest snapshot, and :func:`compact` writes a new snapshot, which has one row
for each report, so only newer log entries need sorting out. A snapshot says which log entry is the current
one and keeps its few key columns; long texts such as narratives stay in the log and are never shuffled to
pick a row. Stopping and restarting a query resumes from its checkpoint with nothing lost or doubled.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railmine import presets
from railmine.session import stage_path
from railmine.sources.ingest import RESULT_COLUMNS, flag_invalid, known_states
from railmine.sources.tables import read_county_points, read_reports, REPORTS_SCHEMA, table_path

#: Columns of the log that snapshots keep.
KEY_COLUMNS = [c for c in RESULT_COLUMNS if c != "versions"]


def report_stream(
    spark: SparkSession,
    source_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the report files of ``source_dir`` with the declared report schema."""
    reader = spark.readStream.schema(REPORTS_SCHEMA)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source_dir)


def _write_updates(output: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
            f"{output}/updates/batch_id={batch_id}"
        )

    return write


def run_ingest_stream(
    spark: SparkSession,
    source_dir: str,
    counties: DataFrame,
    output: str,
    checkpoint: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every report file available now (in as many micro-batches as needed), then stop.

    Rerunning picks up only files that arrived since the last run.
    """
    flagged = flag_invalid(report_stream(spark, source_dir, glob, max_files_per_trigger), known_states(counties))
    source = [f.name for f in REPORTS_SCHEMA.fields]

    quarantine = (
        flagged.where(F.col("reason").isNotNull())
        .select(*source, "reason")
        .writeStream.format("parquet")
        .option("path", output + "/quarantine")
        .option("checkpointLocation", checkpoint + "/quarantine")
        .trigger(availableNow=True)
        .start()
    )

    valid = flagged.where(F.col("reason").isNull()).drop("reason")
    curated = (
        valid.withColumn("revisions", F.array(presets.REVISION))
        .writeStream.foreachBatch(_write_updates(output))
        .option("checkpointLocation", checkpoint + "/curated")
        .trigger(availableNow=True)
        .start()
    )
    quarantine.awaitTermination()
    curated.awaitTermination()


def _latest_snapshot(spark: SparkSession, output: str) -> tuple[str, int] | None:
    """(path, last batch id) of the newest compacted snapshot, if any."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(output + "/current")
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    done = [
        st.getPath()
        for st in fs.listStatus(root)
        if st.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))
    ]
    if not done:
        return None
    best = max(done, key=lambda p: int(p.getName().split("=")[1]))
    return best.toString(), int(best.getName().split("=")[1])


def _current_rows(spark: SparkSession, output: str) -> DataFrame:
    """Each report's highest revision: ``KEY_COLUMNS``, the ``batch_id`` of its log entry and all ``revisions``."""
    log = spark.read.parquet(output + "/updates").select(*KEY_COLUMNS, "batch_id", "revisions")
    snapshot = _latest_snapshot(spark, output)
    if snapshot is not None:
        path, upto = snapshot
        log, known = log.where(F.col("batch_id") > F.lit(upto)), spark.read.parquet(path)
        if log.isEmpty():
            return known
        log = log.unionByName(known)
    latest = log.groupBy(presets.REPORT_KEY).agg(
        F.max(F.struct(*KEY_COLUMNS[1:], "batch_id")).alias("latest"),
        F.array_distinct(F.flatten(F.collect_set("revisions"))).alias("revisions"),
    )
    return latest.select(presets.REPORT_KEY, "latest.*", "revisions")


def curated_view(spark: SparkSession, output: str, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per report key: its highest valid revision, and ``versions``, the number of its distinct revisions.

    It has the given ``columns``, or all; those that only the log has are joined if they are wanted.
    """
    current = _current_rows(spark, output).withColumn("versions", F.size("revisions").cast("bigint")).drop("revisions")
    log = spark.read.parquet(output + "/updates").drop("revisions")
    columns = list(columns or [*(c for c in log.columns if c != "batch_id"), "versions"])
    rest = [c for c in columns if c not in current.columns]
    if rest:
        entry = [presets.REPORT_KEY, presets.REVISION, "batch_id"]
        texts = log.dropDuplicates(entry).select(*[F.col(c).alias(f"_{c}") for c in entry], *rest)
        current = current.join(texts, reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in entry]))
    return current.select(*columns)


def compact(spark: SparkSession, output: str) -> None:
    """Write the current rows as a new snapshot folder named after the last batch it covers.

    Readers then scan the snapshot plus only the log entries written after it. Snapshots are never
    rewritten in place, so a reader is never left without a complete table.
    """
    newest = spark.read.parquet(output + "/updates").agg(F.max("batch_id")).first()[0]
    snapshot = _latest_snapshot(spark, output)
    if newest is None or (snapshot is not None and snapshot[1] >= newest):
        return
    _current_rows(spark, output).write.mode("overwrite").parquet(f"{output}/current/upto={newest}")


def ingest_reports_stream(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Stream the report table of ``data_dir`` into the log of valid rows and return the current rows."""
    tag = hashlib.sha1(data_dir.encode()).hexdigest()[:12]
    out = output or stage_path(spark, "ingest_stream", tag)
    # A table is one file or a folder of files; a stream reads folders, so a single file is picked by its name.
    table = table_path(data_dir, "crossing_reports")
    single = any(f.rstrip("/").endswith("/crossing_reports.parquet") for f in read_reports(spark, data_dir).inputFiles())
    run_ingest_stream(
        spark,
        data_dir if single else table,
        read_county_points(spark, data_dir),
        out + "/tables",
        out + "/checkpoints",
        glob="crossing_reports.parquet" if single else None,
    )
    compact(spark, out + "/tables")
    return curated_view(spark, out + "/tables", RESULT_COLUMNS)
