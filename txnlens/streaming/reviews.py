"""Streaming join of analyst reviews to their payments."""

from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_micros, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    TimestampType,
)

from txnlens import schemas
from txnlens.functions.times import HOUR, micros, micros_between
from txnlens.operators.joins import Lookup
from txnlens.operators.ledger import deduplicate_payments
from txnlens.sources import tables
from txnlens.sources.commits import AppendTable
from txnlens.sources.topics import RECEIPT_ORDER, replay
from txnlens.streaming.range_log import DAWN, DUSK, RangePartitionedTable
from txnlens.streaming.runner import (
    END_OF_INPUT,
    LIVE_TRIGGER,
    AVAILABLE_NOW_TRIGGER,
    MicroBatch,
    CheckpointedState,
    await_completion,
    start_foreach_batch,
)
from txnlens.workspace import new_output_path

REVIEWABLE_PAYMENT = schemas.record(
    txn_id=LongType(),
    user_id=LongType(),
    merchant_category=StringType(),
    received_at=TimestampType(),
)
JOINED_REVIEW = schemas.record(
    review_id=LongType(),
    txn_id=LongType(),
    is_fraud=BooleanType(),
    matched=BooleanType(),
    user_id=LongType(),
    merchant_category=StringType(),
    hours_to_review=DoubleType(),
)


@dataclass(frozen=True)
class ReviewJoin:
    """Left-joins reviews to payments received at most ``horizon`` earlier, writing each review once.

    An unmatched review is buffered until the payment stream advances past its timestamp, so either
    stream can be ahead. A stream-stream outer join can neither flush buffered reviews when the input
    ends nor spread a skewed join key across tasks. Instead, the weeks of payments that may still be
    reviewed are stored in a table, and each micro-batch runs a batch join against the ID ranges
    it references.

    Attributes:
        review_lag: Maximum lateness of an out-of-order review, which determines when payments can
            be evicted. With ``None``, lateness is unbounded and all payments are retained.
    """

    joined: AppendTable
    checkpoint: str
    horizon: timedelta = timedelta(days=30)
    review_lag: timedelta | None = None

    def start(
        self,
        payments: DataFrame,
        reviews: DataFrame,
        trigger: timedelta | None = LIVE_TRIGGER,
    ) -> StreamingQuery:
        """Start or resume the join. Payments must arrive in ``received_at`` order and are deduplicated."""
        if self.joined.has(END_OF_INPUT):
            raise RuntimeError(
                "The waiting reviews have been released, so this stream cannot go on."
            )
        combined_df = payments.select(REVIEWABLE_PAYMENT.names).unionByName(
            reviews, allowMissingColumns=True
        )
        return start_foreach_batch(
            combined_df,
            partial(self._process, *self._state()),
            self.checkpoint,
            trigger,
        )

    def release(self) -> None:
        """Flush pending reviews as unmatched. Call this after the input has ended."""
        _, pending_reviews = self._state()
        self.joined.write(
            pending_reviews.latest().withColumn("matched", lit(False)), END_OF_INPUT
        )

    def _state(self) -> tuple[RangePartitionedTable, CheckpointedState]:
        spark = self.joined.spark
        payment_log = RangePartitionedTable(
            spark,
            f"{self.checkpoint}/payments",
            REVIEWABLE_PAYMENT,
            ["txn_id", "received_at"],
        )
        return payment_log, CheckpointedState(
            spark, self.checkpoint, "waiting", schemas.REVIEW
        )

    def _process(
        self,
        payment_log: RangePartitionedTable,
        pending_reviews: CheckpointedState,
        batch: MicroBatch,
    ) -> None:
        batch_df = batch.keep(batch.rows)
        is_review = col("review_id").isNotNull()
        payment_log.add(
            batch.keep(
                deduplicate_payments(
                    batch_df.filter(~is_review).select(REVIEWABLE_PAYMENT.names)
                )
            ),
            batch.token,
        )
        reviews = pending_reviews.before(batch).union(
            batch_df.filter(is_review).select(schemas.REVIEW.names)
        )
        min_review_micros = reviews.agg(
            coalesce(unix_micros(F.min("reviewed_at")), lit(DAWN))
        ).first()[0]
        joined_df = batch.keep(self._match(reviews, payment_log, min_review_micros))
        self.joined.write(joined_df.filter("settled"), batch.token)
        pending_reviews.leave(batch, joined_df.filter(~col("settled")))
        if self.review_lag is not None:
            min_progress_micros = min(
                min_review_micros, payment_log.highest("received_at") or DAWN
            )
            payment_log.forget(
                "received_at",
                min_progress_micros - micros(self.horizon + self.review_lag),
            )

    def _match(
        self,
        reviews: DataFrame,
        payment_log: RangePartitionedTable,
        min_review_micros: int,
    ) -> DataFrame:
        """Left-join reviews to payments, marking a row ``settled`` if no later payment can change it."""
        is_unmatchable = col("txn_id").isNull() | col("reviewed_at").isNull()
        id_lookup = Lookup.of(reviews.filter(~is_unmatchable), "txn_id")
        payments = id_lookup.narrow(
            payment_log.read(
                txn_id=id_lookup.ranges,
                received_at=[(min_review_micros - micros(self.horizon), DUSK)],
            )
        )

        # After a restart, the latest arrival time is read from the table only until the first payment arrives.
        last_arrival = payment_log.highest("received_at")
        if last_arrival is None:
            last_arrival = (
                payment_log.read(received_at=[(min_review_micros, DUSK)])
                .select(unix_micros(F.max("received_at")))
                .scalar()
            )
        is_expired = unix_micros("reviewed_at") < last_arrival
        delay = micros_between("received_at", "reviewed_at")
        is_matched = coalesce(delay.between(0, micros(self.horizon)), lit(False))
        return (
            reviews.filter(~is_unmatchable)
            .join(payments, "txn_id", "left")
            .dropDuplicates(["review_id"])
            .unionByName(reviews.filter(is_unmatchable), allowMissingColumns=True)
            .withColumns(
                {
                    "matched": is_matched,
                    "user_id": when(is_matched, col("user_id")),
                    "merchant_category": when(is_matched, col("merchant_category")),
                    "hours_to_review": when(is_matched, delay / micros(HOUR)),
                    "settled": coalesce(
                        delay.isNotNull() | is_unmatchable | is_expired, lit(False)
                    ),
                }
            )
        )


def stream_review_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay historical payments and reviews together, and return each review joined to its payment."""
    output_dir = new_output_path(spark, "review-join")
    output_table = AppendTable(spark, f"{output_dir}/joined", JOINED_REVIEW)
    review_join = ReviewJoin(
        output_table, f"{output_dir}/checkpoint", review_lag=timedelta(0)
    )
    payments = replay(
        tables.history(spark, data_dir).select(REVIEWABLE_PAYMENT.names), RECEIPT_ORDER
    )
    reviews = replay(tables.reviews(spark, data_dir), ["reviewed_at", "review_id"])
    await_completion(review_join.start(payments, reviews, AVAILABLE_NOW_TRIGGER))
    review_join.release()
    return review_join.joined.read()
