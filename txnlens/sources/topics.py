"""Payment message topics, backed by Kafka or by a directory of ordered Parquet files."""

import math
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from itertools import batched
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    spark_partition_id,
    timestamp_millis,
    unix_millis,
    zeroifnull,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from txnlens import schemas
from txnlens.operators.messages import encode
from txnlens.session import parallelism
from txnlens.sources.files import SharedPath
from txnlens.workspace import create_scratch_folder

KAFKA_SCHEME = "kafka://"
MAX_KAFKA_PARTITIONS = 2**16

RECEIPT_ORDER = ("received_at", "txn_id")
LANDING_ORDER = ("landed_at", "txn_id")

REPLAY_BATCHES_SETTING = "spark.txnlens.replayBatches"
MIN_REPLAY_BATCHES = 3
MIN_FILE_ROWS = 4_000
USUAL_FILE_ROWS = 2_000_000
# Worst-case resolution of file modification times on an object store.
STORE_CLOCK_SECONDS = 1

_POSITION = "position"
_FILE_TIME = "_metadata.file_modification_time"


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's Kafka connector, which receives ``options`` unchanged."""

    spark: SparkSession
    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict, repr=False)

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Read from the earliest offset, at most ``batch_limit`` messages per micro-batch."""
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.name, startingOffsets="earliest"
        )
        if batch_limit:
            reader = reader.options(maxOffsetsPerTrigger=batch_limit)
        return from_kafka_records(reader.options(**self._connection).load())

    def watched_stream(self, batch_limit: int | None = None) -> DataFrame:
        """Delegate to ``stream``, since the connector already reports lag metrics."""
        return self.stream(batch_limit)

    def backlog(self, progress: StreamingQueryProgress) -> int | None:
        """Return the maximum offset lag across partitions after a micro-batch."""
        max_lag = progress.sources[0].metrics.get("maxOffsetsBehindLatest")
        return None if max_lag is None else int(max_lag)

    def publish(self, payments: DataFrame) -> None:
        """Publish payments with at-least-once delivery."""
        to_kafka_records(payments).write.format("kafka").options(
            topic=self.name, **self._connection
        ).save()

    @property
    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers} | self.options


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Assign each record a ``txn_id`` that is unique in the topic and increasing within its partition."""
    txn_id = col("offset") * MAX_KAFKA_PARTITIONS + col("partition")
    return records.select(txn_id, "timestamp", "value", "partition").toDF(
        *schemas.PARTITIONED_MESSAGE.names
    )


def to_kafka_records(payments: DataFrame) -> DataFrame:
    """Encode payments as Kafka records, partitioned by user because Kafka preserves order only per producer."""
    partition_key = coalesce("user_id", "txn_id")
    return encode(
        payments.repartition(partition_key).sortWithinPartitions("txn_id")
    ).select("key", "value")


class FolderTopic:
    """A directory of files that hold consecutive row ranges, ordered by modification time.

    Spark's file source reads the oldest files first, which preserves row order across micro-batches.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType = schemas.TOPIC_RECORD
    ):
        self.spark = spark
        self.schema = schema
        self.folder = SharedPath(spark, path)

    def stream(self, batch_limit: int | None = None) -> DataFrame:
        """Read from the first file, at most ``batch_limit`` files per micro-batch."""
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, maxFileAge="3650d"
        )
        if batch_limit:
            reader = reader.option("maxFilesPerTrigger", batch_limit)
        return reader.parquet(self.folder.path)

    def watched_stream(self, batch_limit: int | None = None) -> DataFrame:
        """Like ``stream``, but report the read position as an observed metric for ``backlog``."""
        with_position = self.stream(batch_limit).withColumn(
            _POSITION, unix_millis(_FILE_TIME)
        )
        return with_position.observe(_POSITION, F.max(_POSITION)).drop(_POSITION)

    def backlog(self, progress: StreamingQueryProgress) -> int | None:
        """Count the rows remaining after a micro-batch of ``watched_stream``, scanning only unread files."""
        (read_position,) = progress.observedMetrics.get(_POSITION, [None])
        if read_position is None:
            return None
        return (
            self.read()
            .filter(col(_FILE_TIME) > timestamp_millis(lit(read_position)))
            .count()
        )

    def partitions(self) -> list[int]:
        """Return the IDs of the non-empty topic partitions."""
        return sorted(
            partition
            for (partition,) in self.read()
            .select(zeroifnull("topic_partition"))
            .distinct()
            .collect()
        )

    def read(self) -> DataFrame:
        """Read the entire topic as a batch DataFrame."""
        return self.spark.read.schema(self.schema).parquet(
            self.folder.path, recursiveFileLookup=True
        )

    def publish(self, payments: DataFrame) -> None:
        """Append payments as messages in ``txn_id`` order."""
        self.append(payments, ["txn_id"], parallelism(self.spark), encode)

    def append(
        self,
        rows: DataFrame,
        order: Sequence[str],
        num_files: int,
        projection: Callable[[DataFrame], DataFrame] | None = None,
        batch_files: int = 1,
    ) -> None:
        """Append ``rows`` to the topic, applying ``projection`` after the shuffle.

        Files are written in parallel and then given increasing modification times. Where those cannot
        be set, as on object stores, files are copied into place sequentially, ``batch_files`` at a time.
        Readers must then consume a multiple of ``batch_files`` files per micro-batch.
        """
        # Break ties by input partition ID so that duplicates of one row can be spread across files.
        partitioned = rows.withColumn(
            "_origin", spark_partition_id()
        ).repartitionByRange(num_files, *order, "_origin")
        ordered = partitioned.drop("_origin").sortWithinPartitions(*order)
        staging_dir = self._next_segment().draft()
        (projection(ordered) if projection else ordered).write.parquet(staging_dir.path)
        part_files = [
            staging_dir / name
            for name in sorted(
                staging_dir.names("part-*"), key=lambda name: int(name.split("-")[1])
            )
        ]
        if self._date_in_order(part_files):
            staging_dir.rename(self._next_segment())
        else:
            for file_group in batched(part_files, batch_files):
                self._copy_as_segment(file_group, batch_files)
            staging_dir.discard()

    def _next_segment(self) -> SharedPath:
        last_segment = self.folder.last_name("segment-*")
        return (
            self.folder
            / f"segment-{int(last_segment.removeprefix('segment-')) + 1 if last_segment else 0:010d}"
        )

    def _date_in_order(self, files: Sequence[SharedPath]) -> bool:
        """Set increasing modification times after the topic's last file, and return whether they took effect."""
        start_seconds = math.ceil(time.time()) + 1
        if last_segment := self.folder.last_name("segment-*"):
            segment_dir = self.folder / last_segment
            start_seconds = max(
                start_seconds,
                (segment_dir / segment_dir.last_name("part-*")).modified() // 1000 + 1,
            )
        for offset, file in enumerate(files):
            file.set_modified((start_seconds + offset) * 1000)
            if not offset and file.modified() != start_seconds * 1000:
                return False
        return True

    def _copy_as_segment(self, files: Sequence[SharedPath], num_files: int) -> None:
        """Copy ``files`` into a segment of exactly ``num_files`` files, all newer than the existing ones."""
        time.sleep(STORE_CLOCK_SECONDS)
        rows = self.spark.read.parquet(*(file.path for file in files))
        staging_dir = self._next_segment().draft()
        rows.repartition(num_files).write.parquet(staging_dir.path)
        for _ in range(num_files - staging_dir.count("part-*")):
            rows.limit(0).write.parquet(staging_dir.path, mode="append")
        staging_dir.rename(self._next_segment())


def open_topic(spark: SparkSession, address: str) -> KafkaTopic | FolderTopic:
    """Open ``kafka://host:port[,host:port]/topic[?option=value&...]``, or any other address as a directory."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(spark, address)
    url = urlsplit(address)
    if not url.netloc or not url.path.strip("/"):
        raise ValueError(f"Expected an address like {KAFKA_SCHEME}host:port/topic.")
    return KafkaTopic(
        spark, url.netloc, url.path.strip("/"), dict(parse_qsl(url.query))
    )


class Replay:
    """Replays a stored table as an ordered stream of micro-batches.

    A micro-batch has at most one file of ``USUAL_FILE_ROWS`` rows per task, so its size scales with the
    cluster rather than the table. ``spark.txnlens.replayBatches`` sets the minimum number of micro-batches.
    """

    def __init__(self, rows: DataFrame, order: Sequence[str]):
        spark = rows.sparkSession
        row_count = rows.count()
        num_tasks = parallelism(spark)
        min_batches = int(
            spark.conf.get(REPLAY_BATCHES_SETTING, str(MIN_REPLAY_BATCHES))
        )
        self.order = order
        self.topic = FolderTopic(
            spark, create_scratch_folder(spark, "replay"), rows.schema
        )
        self.batches = max(
            min_batches, math.ceil(row_count / (num_tasks * USUAL_FILE_ROWS))
        )
        self.batch_files = max(
            1, min(num_tasks, row_count // (MIN_FILE_ROWS * self.batches))
        )

    def deliver(self, rows: DataFrame, share: float = 1.0) -> DataFrame:
        """Append ``rows`` and return the stream. ``share`` is their approximate fraction of the table."""
        num_files = max(1, round(self.batches * share)) * self.batch_files
        self.topic.append(rows, self.order, num_files, batch_files=self.batch_files)
        return self.topic.stream(self.batch_files)


def replay(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Return all of ``rows`` as a stream; see ``Replay``."""
    return Replay(rows, order).deliver(rows)
