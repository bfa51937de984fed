import random
from dataclasses import replace
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.support import (
    assert_tables_equal,
    time_at,
    collect_by_key,
    make_df,
    payment,
    get_physical_plan,
    records,
)
from txnlens import schemas, workspace
from txnlens.operators.messages import select_accepted, decode
from txnlens.session import run_concurrently
from txnlens.sources import topics
from txnlens.sources.commits import DELETED, AppendTable, StateTable, UpsertTable
from txnlens.sources.files import SharedPath
from txnlens.streaming.runner import (
    AVAILABLE_NOW_TRIGGER,
    await_completion,
    start_foreach_batch,
)

KAFKA_RECORD_SCHEMA = "partition int, offset bigint, timestamp timestamp, value binary"


def payments(spark, *ids: int, **fields):
    return make_df(
        spark, [payment(txn_id, txn_id, **fields) for txn_id in ids], schemas.HISTORY
    )


def test_append_is_idempotent_per_token_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), schemas.PAYMENT)
    assert table.read().count() == 0
    table.write(payments(spark, 1), "batch-1")
    table.write(payments(spark, 1), "batch-1")
    table.write(payments(spark, 2), "1")
    with pytest.raises(PySparkException):
        table.write(
            spark.range(8).select(
                (lit(1) / (col("id") - 7)).cast("bigint").alias("txn_id")
            ),
            "batch-2",
        )
    table.write(payments(spark, 3), "batch-2")
    for df in (table.read(), spark.read.parquet(table.folder.path)):
        assert sorted(row["txn_id"] for row in records(df)) == [1, 2, 3]


def test_upserts_and_deletes_persist_across_compaction(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), schemas.PAYMENT, ["txn_id"])
    table.write(payments(spark, 1, 2, 3))
    initial_df = table.read()
    table.write(payments(spark, 2, 4, location=None))
    table.write(payments(spark, 3).withColumn(DELETED, lit(True)))
    assert collect_by_key(table.read(), "txn_id", "location") == {
        1: "A",
        2: None,
        4: None,
    }
    table.compact()
    assert "Aggregate" not in get_physical_plan(table.read())
    table.write(payments(spark, 3, 4, location="B"))
    assert collect_by_key(table.read(), "txn_id", "location") == {
        1: "A",
        2: None,
        3: "B",
        4: "B",
    }
    assert collect_by_key(initial_df, "txn_id", "location") == {1: "A", 2: "A", 3: "A"}


def test_upsert_table_auto_compacts_and_skips_compacted_commits(spark, tmp_path):
    table = UpsertTable(
        spark, str(tmp_path), schemas.PAYMENT, ["txn_id"], compact_after=3
    )
    for batch_id in (0, 1, 2, 1, 3):
        table.write(
            payments(spark, 9, batch_id, amount=float(batch_id)), f"batch-{batch_id}"
        )
    assert collect_by_key(table.read(), "txn_id", "amount") == {
        0: 0,
        1: 1,
        2: 2,
        3: 3,
        9: 3,
    }
    assert {
        path.split("/")[-2].split("_")[1] for path in table.read().inputFiles()
    } == {"snapshot", "batch-3"}


def test_concurrent_upserts_to_distinct_keys_all_commit(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), schemas.PAYMENT, ["txn_id"])
    table.write(payments(spark, 0))
    table.compact()
    run_concurrently(
        spark,
        *(partial(table.write, payments(spark, txn_id)) for txn_id in range(1, 7)),
    )
    assert sorted(collect_by_key(table.read(), "txn_id", "amount")) == list(range(7))


def test_state_table_cleans_up_only_commits_from_current_run(spark, tmp_path):
    StateTable(spark, str(tmp_path), schemas.PAYMENT, ["txn_id"]).write(
        payments(spark, 0), "inherited"
    )
    table = StateTable(
        spark, str(tmp_path), schemas.PAYMENT, ["txn_id"], compact_after=2
    )
    for batch_id in (1, 2, 3):
        table.write(payments(spark, batch_id), f"batch-{batch_id}")
    assert sorted(collect_by_key(table.read(), "txn_id", "amount")) == [0, 1, 2, 3]
    assert sorted(name.split("_")[1] for name in table.folder.names("commit=*")) == [
        "batch-3",
        "inherited",
        "snapshot",
    ]


def test_scratch_scope_deletes_only_folders_created_inside_it(spark):
    outer = workspace.create_scratch_folder(spark, "outer")
    with workspace.scratch_scope():
        inner = workspace.create_scratch_folder(spark, "inner")
    assert [SharedPath(spark, path).exists() for path in (outer, inner)] == [
        True,
        False,
    ]


@pytest.mark.parametrize("dates_can_be_set", [True, False])
def test_replay_preserves_order_across_micro_batches(
    spark, tmp_path, monkeypatch, dates_can_be_set
):
    if not dates_can_be_set:
        monkeypatch.setattr(SharedPath, "set_modified", lambda *_: None)
        monkeypatch.setattr(topics, "STORE_CLOCK_SECONDS", 0.05)
    source_df = spark.range(30_000).orderBy(F.hash("id"))
    batches = []
    replay = topics.Replay(source_df, ["id"])
    replay.deliver(source_df.filter("id < 20000"))
    stream = replay.deliver(source_df.filter("id >= 20000"), share=0.5)
    await_completion(
        start_foreach_batch(
            stream,
            lambda batch: batches.append(batch.rows.toArrow()),
            str(tmp_path),
            AVAILABLE_NOW_TRIGGER,
        )
    )
    assert len(batches) == 5
    assert [
        value for batch in batches for value in sorted(batch["id"].to_pylist())
    ] == list(range(30_000))


def test_folder_topic_round_trips_payments(spark, tmp_path):
    topic = topics.open_topic(spark, str(tmp_path))
    topic.publish(payments(spark, 2, 1, merchant_category="a,,b", location=' "Île"\n'))
    assert_tables_equal(
        select_accepted(decode(topic.read())),
        payments(spark, 1, 2, merchant_category="a,,b", location=' "Île"\n'),
    )


def test_open_topic_parses_kafka_urls(spark):
    assert topics.open_topic(spark, "kafka://a:9092,b:9092/paid") == topics.KafkaTopic(
        spark, "a:9092,b:9092", "paid"
    )
    assert topics.open_topic(spark, "kafka://a:9092/paid?minPartitions=64").options == {
        "minPartitions": "64"
    }
    with pytest.raises(ValueError, match="topic"):
        topics.open_topic(spark, "kafka://a:9092")


def test_kafka_stream_starts_from_earliest_offsets(spark):
    # No Kafka connector is needed: the mock reader only records the options it receives.
    captured_options, reader = {}, Mock()
    reader.format.return_value = reader
    reader.options.side_effect = (
        lambda **options: captured_options.update(options) or reader
    )
    reader.load.return_value = spark.createDataFrame([], KAFKA_RECORD_SCHEMA)
    topic = topics.KafkaTopic(
        Mock(readStream=reader), "a:9092", "paid", {"minPartitions": "64"}
    )
    assert topic.stream(batch_limit=500).schema == schemas.PARTITIONED_MESSAGE
    assert captured_options == {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "paid",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 500,
        "minPartitions": "64",
    }


def test_kafka_offsets_map_to_unique_ids_increasing_per_partition(spark):
    kafka_records = [
        (partition, offset, time_at(), b"")
        for partition in (0, 1, 900)
        for offset in (0, 1, 2**40)
    ]
    source_df = spark.createDataFrame(kafka_records, KAFKA_RECORD_SCHEMA)
    messages_df = topics.from_kafka_records(source_df)
    ids = [row.txn_id for row in messages_df.collect()]
    assert messages_df.schema == schemas.PARTITIONED_MESSAGE
    assert len(set(ids)) == 9 and all(
        ids[n] < ids[n + 1] < ids[n + 2] for n in (0, 3, 6)
    )


def test_kafka_records_are_partitioned_by_user_and_ordered(spark):
    rows = [
        payment(n, user_id=n % 5, amount=float(n))
        for n in random.Random(0).sample(range(200), 200)
    ]
    kafka_df = topics.to_kafka_records(
        make_df(spark, rows, schemas.HISTORY)
    ).withColumn("task", spark_partition_id())
    decoded_rows = decode(kafka_df).collect()
    for user in range(5):
        user_rows = [row for row in decoded_rows if row.key == str(user).encode()]
        assert [row.amount for row in user_rows] == list(range(user, 200, 5))
        assert len({row.task for row in user_rows}) == 1


def test_output_path_uses_configured_workspace_root(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: str(tmp_path))
    assert workspace.new_output_path(spark, "trial").startswith(f"{tmp_path}/trial-")


def test_make_temporary_rejects_existing_folder(spark, tmp_path):
    with pytest.raises(OSError, match="create"):
        SharedPath(spark, str(tmp_path)).make_temporary()
