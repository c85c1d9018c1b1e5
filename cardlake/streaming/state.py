"""Silver transactions and live tables kept from a stream of raw transactions.

Three kinds of streaming queries keep a store, each with its own checkpoint,
so that any of them can be stopped and started again at any time:

1. ``rows``: each distinct raw row once, cleaned. Spark's state store knows
   the rows seen before, however far apart repeats arrive.
2. ``conflicts``: ids that have come with two or more different rows.
3. ``hours``, ``cards`` and ``uses``: what each batch adds to the live tables.

A batch only ever adds files, as many as its own rows need; nothing written
earlier is read or rewritten for it. Readers put the parts together: they
leave out the rows of conflicting ids, and take them off the sums again.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cardlake.operators.numbering import last_n
from cardlake.plans.layers import RAW_TX_COLUMNS, cleaned_transaction
from cardlake.plans.reports import card_status
from cardlake.schemas import SILVER_TRANSACTION_COLUMNS
from cardlake.sources.tables import path_exists, write_text_file

LIVE_TABLES = ("hours", "cards", "uses")
STATUS_RECENT = 3

ROWS = ("transaction_id string, card_id string, business_id string, user_id string, transaction_ts timestamp_ntz, "
        "amount decimal(10,2), declined boolean, product_ids array<bigint>, lat double, longitude double, "
        "raw_timestamp string")
CONFLICTS = "transaction_id string"
HOURS = "business_id string, window_start timestamp_ntz, attempts bigint, accepted bigint, revenue decimal(38,2)"
CARDS = "card_id string, transaction_id string, transaction_ts timestamp_ntz, declined boolean"
USES = "card_id string, period bigint, first_use timestamp_ntz, last_use timestamp_ntz"
PERIOD = 30  # days; silences are looked for that are at least as long

_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on the executors' disks instead of in memory."""
    before = spark.conf.get(_STATE_STORE)
    spark.conf.set(_STATE_STORE, _ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(_STATE_STORE, before)


class BatchTable:
    """A table to which each batch adds its rows exactly once.

    Every attempt writes to a new folder, and a small file written last makes
    that folder part of the table. What a stopped attempt left is never read.
    """

    def __init__(self, spark: SparkSession, root: str, name: str, schema: str):
        self.spark, self.schema = spark, schema
        self.path, self.finished = f"{root}/{name}", f"{root}/finished/{name}"

    def add(self, rows: DataFrame, batch_id: int) -> None:
        marker = f"{self.finished}/{batch_id:012d}"
        if path_exists(self.spark, marker):
            return
        attempt = f"{batch_id:012d}-{uuid.uuid4().hex}"
        rows.write.parquet(f"{self.path}/attempt={attempt}")
        write_text_file(self.spark, marker, attempt)

    def read(self) -> DataFrame:
        if not path_exists(self.spark, self.finished):
            return self.spark.createDataFrame([], self.schema)
        finished = self.spark.read.text(self.finished).withColumnRenamed("value", "attempt")
        rows = self.spark.read.schema(f"{self.schema}, attempt string").parquet(self.path)
        return rows.join(finished, "attempt", "left_semi").drop("attempt")

    def stream(self) -> DataFrame:
        """The rows as they are written, those of stopped attempts included."""
        return self.spark.readStream.schema(f"{self.schema}, attempt string").parquet(self.path).drop("attempt")


class SilverStore:
    """The tables kept from one stream of raw transactions, all under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.conflicts = BatchTable(spark, self.root, "conflicts", CONFLICTS)
        self.hours = BatchTable(spark, self.root, "hours", HOURS)
        self.cards = BatchTable(spark, self.root, "cards", CARDS)
        self.uses = BatchTable(spark, self.root, "uses", USES)

    # ------------------------------------------------------------ writing
    def advance(self, stream: DataFrame, live: Iterable[str] = LIVE_TABLES) -> None:
        """Take in everything that has arrived, then stop; ``live`` names the live tables to keep (of LIVE_TABLES)."""
        for writer in self._writers(stream, live):
            self._start(writer.trigger(availableNow=True)).awaitTermination()

    def follow(self, stream: DataFrame, live: Iterable[str] = LIVE_TABLES, every: str = "1 minute") -> list[StreamingQuery]:
        """Take in what has arrived, then keep running; the caller owns the returned queries.

        The queries move on their own, so a conflicting id may show for up to
        one trigger before it disappears.
        """
        live = tuple(live)
        self.advance(stream, live)
        return [self._start(writer.trigger(processingTime=every)) for writer in self._writers(stream, live)]

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        with state_on_disk(self.spark):
            return writer.start()

    def _writers(self, stream: DataFrame, live: Iterable[str]) -> Iterator[DataStreamWriter]:
        """The store's queries in order; each reads what the first has written, so they are made one by one."""
        distinct = stream.select(*RAW_TX_COLUMNS).dropDuplicates()
        rows = distinct.select(*cleaned_transaction(), F.col("timestamp").alias("raw_timestamp"))
        yield (rows.writeStream.format("parquet").option("path", f"{self.root}/rows")
               .option("checkpointLocation", f"{self.root}/progress/rows"))
        arrived = self.spark.readStream.schema(ROWS).parquet(f"{self.root}/rows")
        repeated = arrived.groupBy("transaction_id").count().where(F.col("count") > 1).select("transaction_id")
        yield self._adding(repeated, self.conflicts, lambda ids: ids).outputMode("update")
        if "hours" in live:
            yield self._adding(arrived, self.hours, company_hours)
        if "cards" in live:
            yield self._adding(arrived, self.cards, latest_of_cards)
        if "uses" in live:
            yield self._adding(arrived, self.uses, card_uses)

    def _adding(self, stream: DataFrame, table: BatchTable, part: Callable[[DataFrame], DataFrame]) -> DataStreamWriter:
        name = table.path.rsplit("/", 1)[1]
        return (stream.writeStream.foreachBatch(lambda rows, batch_id: table.add(part(rows), batch_id))
                .option("checkpointLocation", f"{self.root}/progress/{name}"))

    # ------------------------------------------------------------ reading
    def _rows(self) -> DataFrame:
        if not path_exists(self.spark, f"{self.root}/rows"):
            return self.spark.createDataFrame([], ROWS)
        return self.spark.read.schema(ROWS).parquet(f"{self.root}/rows")

    def _conflicting(self) -> DataFrame:
        return self.conflicts.read().distinct()

    def _withdrawn(self) -> DataFrame:
        """Rows that were added to the live tables although their id conflicts."""
        return self._rows().join(self._conflicting(), "transaction_id", "left_semi")

    def silver(self) -> DataFrame:
        """Clean transactions, each id once."""
        timed = self._rows().where(F.col("transaction_ts").isNotNull())
        return timed.join(self._conflicting(), "transaction_id", "left_anti").select(*SILVER_TRANSACTION_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Distinct raw rows set aside, with the reason."""
        marked = self._rows().join(self._conflicting().withColumn("_conflict", F.lit(True)), "transaction_id", "left")
        reason = F.when(F.col("_conflict"), "conflicting_id").when(F.col("transaction_ts").isNull(), "bad_timestamp")
        return marked.select(F.col("transaction_id").alias("id"), "raw_timestamp", reason.alias("reason")) \
            .where(F.col("reason").isNotNull())

    def _hours(self) -> DataFrame:
        sums = ("attempts", "accepted", "revenue")
        taken_back = company_hours(self._withdrawn()).withColumns({c: -F.col(c) for c in sums})
        return (self.hours.read().unionByName(taken_back).groupBy("business_id", "window_start")
                .agg(*[F.sum(c).alias(c) for c in sums]).where(F.col("attempts") > 0))

    def company_hourly(self) -> DataFrame:
        """Attempts and accepted revenue per company and whole UTC hour."""
        return self._hours().select(
            "business_id", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
            "attempts", F.col("revenue").cast("decimal(38,2)").alias("revenue"))

    def daily_sales(self) -> DataFrame:
        """Accepted total per day; days without accepted rows are absent."""
        return (self._hours().where(F.col("accepted") > 0).groupBy(F.to_date("window_start").alias("sales_date"))
                .agg(F.sum("revenue").cast("decimal(38,2)").alias("total_sales")))

    def card_status(self) -> DataFrame:
        """'inactive' for cards whose latest three transactions are all declined, else 'active'.

        A card's latest rows are among the latest of each batch.
        """
        return card_status(self._by_card(self.cards, latest_of_cards), STATUS_RECENT)

    def _by_card(self, table: BatchTable, part: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """What the batches added for each card; for cards that lost a row to a conflict, the same from the silver rows."""
        changed = self._withdrawn().select("card_id").where(F.col("card_id").isNotNull()).distinct()
        kept = table.read().join(changed, "card_id", "left_anti")
        return kept.unionByName(part(self.silver().join(changed, "card_id", "left_semi")))

    def silent_cards(self, as_of: dt.datetime, days: int = 90) -> DataFrame:
        """One row per use after which a card stayed unused for ``days`` days of 24 hours, up to ``as_of``: card_id, last_use, alert_at.

        A late row takes back the alert that it disproves. Within a period of 30
        days only the first and the last use can border on such a silence, so
        a card has few rows to compare, however busy it is.
        """
        if days < PERIOD:
            raise ValueError(f"silences of fewer than {PERIOD} days are not kept")
        uses = self._by_card(self.uses, card_uses).groupBy("card_id", "period").agg(
            F.min("first_use").alias("first_use"), F.max("last_use").alias("last_use"))
        following = F.lead("first_use").over(Window.partitionBy("card_id").orderBy("period"))
        due = uses.select("card_id", "last_use", (F.col("last_use") + F.make_dt_interval(F.lit(days))).alias("alert_at"), following.alias("_next"))
        return due.where((F.col("_next").isNull() | (F.col("_next") > F.col("alert_at"))) & (F.col("alert_at") <= F.lit(str(as_of)).cast("timestamp_ntz"))).drop("_next")


def company_hours(rows: DataFrame) -> DataFrame:
    """Attempts, accepted attempts and accepted revenue per company and whole UTC hour."""
    accepted = F.col("declined") == F.lit(False)
    start = F.date_trunc("hour", F.col("transaction_ts")).cast("timestamp_ntz")
    known = rows.where(F.col("transaction_ts").isNotNull() & F.col("business_id").isNotNull())
    return known.groupBy("business_id", start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("attempts"), F.count_if(accepted).alias("accepted"),
        F.coalesce(F.sum(F.when(accepted, F.col("amount"))), F.lit(0)).cast("decimal(38,2)").alias("revenue"))


def latest_of_cards(rows: DataFrame) -> DataFrame:
    """Each card's latest rows, as many as its status needs."""
    known = rows.where(F.col("transaction_ts").isNotNull() & F.col("card_id").isNotNull())
    return last_n(known.select("card_id", "transaction_id", "transaction_ts", "declined"), ["card_id"],
                  [F.col("transaction_ts").desc(), F.col("transaction_id").desc()], STATUS_RECENT).drop("recency")


def card_uses(rows: DataFrame) -> DataFrame:
    """The first and last use of each card in every period of 30 days."""
    known = rows.where(F.col("transaction_ts").isNotNull() & F.col("card_id").isNotNull())
    period = F.floor(F.unix_date(F.to_date("transaction_ts")) / PERIOD)
    return known.groupBy("card_id", period.alias("period")).agg(
        F.min("transaction_ts").alias("first_use"), F.max("transaction_ts").alias("last_use"))
