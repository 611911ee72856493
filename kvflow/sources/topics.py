"""Topic transports: Kafka, or a folder-backed topic log with Kafka's columns.

Both read and write the message-log source schema, so every job runs the same
way against a broker or against a folder. The folder log keeps each topic
under `<root>/topic=<name>/`; each write lands in its own sub-folder named by
the writer and micro-batch, and a rerun of the same micro-batch replaces only
that sub-folder, so retries and restarts add no duplicates.

Kafka needs the `spark-sql-kafka-0-10` package on the classpath.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from kvflow.functions.headers import header, headers

# The message-log source schema (what Spark's Kafka source returns unless headers are asked for).
RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)
RECORD_COLUMNS = [f.name for f in RECORD_SCHEMA.fields]
HEADERS = "headers"  # optional column, as in Spark's Kafka source
ANY_AGE = "36500d"  # Spark skips files dated a week before the newest one unless told otherwise
_BATCH = "batch"  # sub-folder of one write inside a topic folder
_HEADER = StructType([StructField("key", StringType()), StructField("value", BinaryType())])
_LOG_SCHEMA = StructType([*RECORD_SCHEMA.fields, StructField(HEADERS, ArrayType(_HEADER)), StructField(_BATCH, StringType())])


def next_offset(records: DataFrame) -> int:
    """An offset above all of `records`; 0 when there are none."""
    highest = records.agg(F.max("offset")).first()[0]
    return 0 if highest is None else highest + 1


def _topic_list(topics) -> list[str]:
    return [topics] if isinstance(topics, str) else list(topics)


class TopicLog:
    """A place topics live: a Kafka cluster or a folder.

    `TopicLog(root="s3://bucket/log")` uses the folder log;
    `TopicLog(kafka_servers="host:9092")` uses Kafka.
    """

    def __init__(self, root: str | None = None, *, kafka_servers: str | None = None, kafka_options: dict | None = None):
        if (root is None) == (kafka_servers is None):
            raise ValueError("give exactly one of root or kafka_servers")
        self.root = root.rstrip("/") if root else None
        self.kafka_servers = kafka_servers
        self.kafka_options = dict(kafka_options or {})

    @property
    def is_kafka(self) -> bool:
        return self.kafka_servers is not None

    # -- reading -------------------------------------------------------------
    def kafka_read_options(self, topics, starting: str = "earliest", max_offsets_per_trigger: int | None = None) -> dict:
        opts = {
            "kafka.bootstrap.servers": self.kafka_servers,
            "subscribe": ",".join(_topic_list(topics)),
            "startingOffsets": starting,
            **self.kafka_options,
        }
        if max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        return opts

    def read_stream(
        self,
        spark: SparkSession,
        topics,
        starting: str = "earliest",
        max_files_per_trigger: int | None = None,
        max_offsets_per_trigger: int | None = None,
        start_file: str | None = None,
    ) -> DataFrame:
        """Stream records of `topics` with the message-log schema.

        `starting="latest"` skips what the topics hold when the stream is first
        defined, as a live consumer would. A folder log needs `start_file` (a path
        beside the checkpoint) to remember the files of that moment: a restart with
        the same path then also delivers what landed in between. Spark doesn't open
        the files left out, and its file source keeps a list as long as this one.
        Kafka's checkpoint remembers the position by itself.
        """
        names = _topic_list(topics)
        if self.is_kafka:
            df = spark.readStream.format("kafka").options(**self.kafka_read_options(names, starting, max_offsets_per_trigger)).load()
            return df.select(*RECORD_COLUMNS)
        # Each topic folder is streamed on its own, with partition discovery
        # off (recursive lookup), so a reader may start before the first
        # write; the folder is created if needed.
        from kvflow.sources.files import filesystem_of

        file_schema = StructType([f for f in RECORD_SCHEMA.fields if f.name != "topic"])
        streams = []
        for name in names:
            folder = f"{self.root}/topic={name}"
            filesystem, path = filesystem_of(folder)
            filesystem.create_dir(path, recursive=True)
            reader = spark.readStream.schema(file_schema).format("parquet").option("recursiveFileLookup", "true")
            reader = reader.option("maxFileAge", ANY_AGE)
            if max_files_per_trigger:
                reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
            one = reader.load(folder)
            if starting == "latest":
                present = _files_at_start(spark, folder, f"{start_file}-{name}" if start_file else None)
                if present:
                    one = one.where(~F.col("_metadata.file_path").isin(present))
            elif starting != "earliest":
                raise ValueError("the folder log supports starting='earliest' or 'latest'")
            streams.append(one.withColumn("topic", F.lit(name)).select(*RECORD_COLUMNS))
        out = streams[0]
        for more in streams[1:]:
            out = out.unionByName(more)
        return out

    def read(self, spark: SparkSession, topics=None, headers: bool = False) -> DataFrame:
        """Batch read of everything `topics` hold (every topic when None), with
        their `headers` if asked for."""
        columns = [*RECORD_COLUMNS, HEADERS] if headers else RECORD_COLUMNS
        if self.is_kafka:
            if topics is None:
                raise ValueError("name the topics to read from Kafka")
            opts = self.kafka_read_options(topics)
            opts.pop("startingOffsets", None)
            return spark.read.format("kafka").options(**opts, includeHeaders=str(headers).lower()).load().select(*columns)
        df = spark.read.schema(_LOG_SCHEMA).option("basePath", self.root).parquet(self.root)
        return (df if topics is None else df.where(F.col("topic").isin(_topic_list(topics)))).select(*columns)

    def read_once(self, spark: SparkSession, topics) -> DataFrame:
        """Copied records, each once however often it was written: `topic`, `key`, `value`,
        and the place that it was copied from as `source_topic`, `partition` and `offset`.

        A sink that writes at least once repeats records after a failure. Their
        headers (see `source_headers`) tell repeats from records that only look alike.
        """
        copies = self.read(spark, topics, headers=True)
        place = {"source_topic": "string", "partition": "int", "offset": "long"}
        return copies.select("topic", "key", "value", *[header(f"source.{c}").cast(t).alias(c) for c, t in place.items()]).distinct()

    def next_offset(self, spark: SparkSession, topic: str) -> int:
        """An offset above every one that a folder log's `topic` holds, in any partition."""
        return next_offset(self.read(spark, topic))

    # -- writing -------------------------------------------------------------
    @staticmethod
    def _producer_frame(df: DataFrame) -> DataFrame:
        """Columns a producer sends: key, value, topic, and partition when given."""
        cols = {"key": F.col("key").cast("binary"), "value": F.col("value").cast("binary"), "topic": F.col("topic")}
        for c, t in (("partition", "int"), ("offset", "long"), ("timestamp", "timestamp"), ("timestampType", "int")):
            cols[c] = F.col(c).cast(t) if c in df.columns else F.lit(None).cast(t)
        if "timestamp" not in df.columns:
            cols["timestamp"] = F.current_timestamp()
            cols["timestampType"] = F.lit(1)
        return df.select(*[cols[c].alias(c) for c in RECORD_COLUMNS], *_headers_of(df))

    def write(self, df: DataFrame, writer: str) -> None:
        """Batch-append records (with key, value and topic columns).

        Rewriting with the same `writer` tag replaces that earlier write
        instead of adding to it.
        """
        if self.is_kafka:
            df.select("key", "value", "topic", *_headers_of(df)).write.format("kafka").options(
                **{"kafka.bootstrap.servers": self.kafka_servers, **self.kafka_options}
            ).save()
            return
        out = self._producer_frame(df).withColumn(_BATCH, F.lit(writer))
        (
            out.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("topic", _BATCH)
            .parquet(self.root)
        )

    def write_stream(self, df: DataFrame, checkpoint: str, writer: str) -> DataStreamWriter:
        """A stream writer for records with key, value and topic columns.

        Kafka's sink is at-least-once. The folder log writes each micro-batch
        under its batch id, so a micro-batch replayed after a restart replaces
        its own output and the result is exactly-once.
        """
        if self.is_kafka:
            return (
                df.select("key", "value", "topic", *_headers_of(df))
                .writeStream.format("kafka")
                .option("kafka.bootstrap.servers", self.kafka_servers)
                .options(**self.kafka_options)
                .option("checkpointLocation", checkpoint)
            )
        log = self

        def land(batch: DataFrame, batch_id: int) -> None:
            log.write(batch, f"{writer}-{batch_id:012d}")

        return df.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint)


def source_headers(topic="topic") -> Column:
    """Headers that say where a record is copied from, for `TopicLog.read_once`."""
    return headers(**{"source.source_topic": topic, "source.partition": "partition", "source.offset": "offset"})


def _headers_of(df: DataFrame) -> list[str]:
    return [HEADERS] if HEADERS in df.columns else []


def _files_at_start(spark: SparkSession, folder: str, start_file: str | None) -> list[str]:
    """The files that `folder` held when `start_file` was first given; it keeps their names."""
    from kvflow.sources.files import create_file, filesystem_of

    def listed() -> list[str]:
        files = spark.read.schema("value binary").option("recursiveFileLookup", "true").parquet(folder)
        return [r[0] for r in files.select("_metadata.file_path").distinct().collect()]

    if start_file is None:
        return listed()
    filesystem, path = filesystem_of(start_file)
    if not filesystem.get_file_info(path).is_file:
        create_file(filesystem, path, "\n".join(listed()).encode())
    with filesystem.open_input_stream(path) as stream:
        return stream.read().decode().splitlines()
