"""Transactions matched with the receipts of their delivery, both read as streams.

Two streaming queries keep the matches. One is the store's own, which cleans the
transactions. The other joins their stream with that of the receipts: whichever
side comes first waits in the join's state for the other, so each pair is found
once, in whatever portions and order the two arrive. Transactions without a
receipt are put in when the matches are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.functions.cleaning import parse_transaction_ts
from cardlake.sources.tables import path_exists
from cardlake.streaming.state import ROWS, SilverStore, state_on_disk

MATCHES = "transaction_id string, received_at timestamp_ntz"
EARLIEST, LATEST = "INTERVAL 1 HOUR", "INTERVAL 31 DAYS"  # before and after the transaction


class ReceiptMatches:
    """Receipts of one export matched with the transactions of a store; kept in the store's folder under ``name``."""

    def __init__(self, store: SilverStore, name: str = "receipts"):
        self.store = store
        self.path, self.progress = f"{store.root}/matches/{name}", f"{store.root}/progress/matches/{name}"

    def advance(self, receipts: DataFrame, lateness: str | None = None) -> None:
        """Take in all transactions and receipts that have arrived, then stop.

        A receipt belongs to the transaction of its id if it came between one
        hour before and 31 days after it. By default both sides wait for each
        other forever. With ``lateness`` (such as "60 days"), a row waits until
        no other can match it any more, if none comes later than that after
        newer ones of its own stream; rows that do are left out.
        """
        spark = self.store.spark
        at = "timestamp" if lateness else "timestamp_ntz"  # Spark's watermarks take no others
        payments = spark.readStream.schema(ROWS).parquet(f"{self.store.root}/rows").select("transaction_id", F.col("transaction_ts").cast(at).alias("paid_at"))
        arrived = receipts.select(F.col("transaction_id").alias("_id"), parse_transaction_ts("received_at").cast(at).alias("received_at"))
        payments, arrived = payments.where("paid_at IS NOT NULL"), arrived.where("received_at IS NOT NULL")
        if lateness:
            payments, arrived = payments.withWatermark("paid_at", lateness), arrived.withWatermark("received_at", lateness)
        matching = F.expr(f"transaction_id = _id AND received_at >= paid_at - {EARLIEST} AND received_at <= paid_at + {LATEST}")
        found = payments.join(arrived, matching).select("transaction_id", F.col("received_at").cast("timestamp_ntz").alias("received_at"))
        with state_on_disk(spark):
            query = (found.writeStream.format("parquet").option("path", self.path)
                     .option("checkpointLocation", self.progress).trigger(availableNow=True).start())
        query.awaitTermination()

    def read(self) -> DataFrame:
        """Every clean transaction with its earliest matching receipt and the number of matching receipts."""
        spark = self.store.spark
        found = spark.read.schema(MATCHES).parquet(self.path) if path_exists(spark, self.path) else spark.createDataFrame([], MATCHES)
        counted = found.groupBy("transaction_id").agg(F.min("received_at").alias("received_at"), F.count(F.lit(1)).alias("receipts"))
        return self.store.silver().select("transaction_id", "transaction_ts").join(counted, "transaction_id", "left").select(
            "transaction_id", "transaction_ts", "received_at", F.coalesce("receipts", F.lit(0)).cast("long").alias("receipts"))
