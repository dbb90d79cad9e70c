"""The snapshot log: a Kafka topic or a Parquet log laid out by UTC message day.

Both yield the envelope ``value BINARY, timestamp TIMESTAMP, partition INT, offset BIGINT``.
The file log stores a ``day`` partition column, so a time-bounded read only lists and
opens the files of the days it needs.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from dockflow import functions as DF
from dockflow.schemas import ENVELOPE

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE.fields]

# A message can be hundreds of kilobytes long, and Spark decodes a whole batch of rows into memory at a time.
# Its usual batch of 4096 rows would be a gigabyte of messages in each task.
MESSAGES_PER_BATCH = 32
BATCH_SETTING = "spark.sql.parquet.columnarReaderBatchSize"

# Landed response files are named '<partition>-<offset>-<epoch microseconds>.json'.
LANDED_NAME = r"^(\d+)-(\d+)-(\d+)\.json$"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def bound_batches(spark: SparkSession) -> None:
    """Let the session's Parquet scans decode at most ``MESSAGES_PER_BATCH`` rows at a time.

    Spark has this setting for a session only, not for one table.
    """
    if int(spark.conf.get(BATCH_SETTING)) > MESSAGES_PER_BATCH:
        spark.conf.set(BATCH_SETTING, MESSAGES_PER_BATCH)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a file-backed log, with or without the ``day`` layout."""
    bound_batches(spark)
    return spark.read.parquet(path)


def scan_log_range(spark: SparkSession, path: str, start, end) -> DataFrame:
    """Messages with ``start <= timestamp < end`` from a file log.

    On a log laid out by day the day bounds prune directories; the timestamp bounds are
    pushed to the Parquet reader as row-group filters.  An empty range is no error.
    """
    df = read_log(spark, path)
    s, e = F.lit(start).cast("timestamp"), F.lit(end).cast("timestamp")
    cond = (F.col("timestamp") >= s) & (F.col("timestamp") < e)
    if "day" in df.columns:
        cond = cond & (F.col("day") >= DF.utc_day(s)) & (F.col("day") <= DF.utc_day(e))
    return df.where(cond).select(*ENVELOPE_COLUMNS)


def kafka_scan_range(spark: SparkSession, servers: str, topic: str, start_ms: int, end_ms: int,
                     options: dict | None = None) -> DataFrame:
    """Messages of a Kafka topic between two instants (epoch milliseconds).

    ``startingOffsetsByTimestampStrategy=latest`` makes a range beyond the retained log
    an empty read rather than an error.  Needs the Spark Kafka connector on the classpath.
    """
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingTimestamp", str(start_ms))
              .option("endingTimestamp", str(end_ms))
              .option("startingOffsetsByTimestampStrategy", "latest")
              .option("failOnDataLoss", "false"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    df = reader.load().select(*ENVELOPE_COLUMNS)
    return df.where((F.col("timestamp") >= F.timestamp_millis(F.lit(start_ms)))
                    & (F.col("timestamp") < F.timestamp_millis(F.lit(end_ms))))


def stream_log(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The file log as an unbounded stream, from its earliest file.

    ``path`` is the log folder, or a single Parquet file, which is then watched by name
    in its folder.
    """
    bound_batches(spark)
    reader = spark.readStream.schema(ENVELOPE).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    folder, name = _split_if_file(spark, path)
    if name is not None:
        reader = reader.option("pathGlobFilter", name)
    return reader.load(folder).select(*ENVELOPE_COLUMNS)


def _split_if_file(spark: SparkSession, path: str) -> tuple[str, str | None]:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return hpath.getParent().toString(), hpath.getName()
    return path, None


def stream_kafka(spark: SparkSession, servers: str, topic: str, options: dict | None = None) -> DataFrame:
    """A Kafka topic as an unbounded stream from its earliest offset."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", "earliest")
              .option("failOnDataLoss", "false"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(*ENVELOPE_COLUMNS)


def publish_log(spark: SparkSession, messages: DataFrame, path: str) -> DataFrame:
    """Append messages to a file log partitioned by UTC day, each (partition, offset) once.

    Positions already stored are found by an anti-join restricted to the days being
    published, so a republish or a retry after a failure adds no copies and reads only
    the affected days.  Returns the log as stored afterwards.
    """
    incoming = (messages.select(*ENVELOPE_COLUMNS).dropDuplicates(["partition", "offset"])
                .withColumn("day", DF.utc_day("timestamp")))
    if _exists(spark, path):
        stored = spark.read.parquet(path).select("day", "partition", "offset")
        incoming = incoming.join(stored, ["day", "partition", "offset"], "left_anti")
    incoming.write.mode("append").partitionBy("day").parquet(path)
    return read_log(spark, path).select(*ENVELOPE_COLUMNS, "day")


def publish_kafka(messages: DataFrame, servers: str, topic: str, acks: str = "1") -> None:
    """Send keyless messages to a Kafka topic with leader-only acknowledgement."""
    (messages.select("value").write.format("kafka")
     .option("kafka.bootstrap.servers", servers)
     .option("kafka.acks", acks)
     .option("topic", topic)
     .save())


def read_landed(spark: SparkSession, directory: str) -> DataFrame:
    """Landed response files as envelope rows, bytes unchanged.

    The name '<partition>-<offset>-<epoch microseconds>.json' gives the log position and
    the capture time; files with other names are skipped.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.json")
             .load(directory).select("path", "content"))
    empty = _empty_files(spark, directory)
    if empty:
        # File scans skip zero-length files; an empty response is still a message.
        files = files.unionByName(spark.createDataFrame([(p, b"") for p in empty], "path string, content binary"))
    fname = F.regexp_extract(F.col("path"), r"([^/]+)$", 1)
    ok = fname.rlike(LANDED_NAME)
    return files.where(ok).select(
        F.col("content").alias("value"),
        F.timestamp_micros(F.regexp_extract(fname, LANDED_NAME, 3).cast("bigint")).alias("timestamp"),
        F.regexp_extract(fname, LANDED_NAME, 1).cast("int").alias("partition"),
        F.regexp_extract(fname, LANDED_NAME, 2).cast("bigint").alias("offset"),
    )


def _empty_files(spark: SparkSession, directory: str) -> list[str]:
    """Paths of the zero-length '*.json' files directly in ``directory``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(directory)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = []
    it = fs.listFiles(hpath, False)
    while it.hasNext():
        st = it.next()
        if st.getLen() == 0 and st.getPath().getName().endswith(".json"):
            out.append(st.getPath().toString())
    return out


def ingest_landed(spark: SparkSession, directory: str, log_path: str) -> DataFrame:
    """Append the landed files not yet in the log; a rerun appends nothing."""
    return publish_log(spark, read_landed(spark, directory), log_path).select(*ENVELOPE_COLUMNS)


def landed_file_name(partition: int, offset: int, micros: int) -> str:
    """The landed-file name of one message."""
    name = f"{partition}-{offset}-{micros}.json"
    assert re.match(LANDED_NAME, name)
    return os.path.basename(name)
