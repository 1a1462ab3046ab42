"""Leave and sale state of stalls, per weekly market cycle, from leave and booking rows as they arrive.

Each stall's cycle has its own state, which a timer frees when the cycle has expired in event time. A running
stream thus holds one or two cycles per stall, however long it has been running.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

import talad
from talad.functions.calendar import cycle_expires_at, market_day
from talad.operators.views import CANCEL_TYPES, LEAVE_TYPES
from talad.sources.sheets import load_booking_sheet, load_leave_sheet
from talad.streaming.state import latest_updates, read_updates, start_updates

cloudpickle.register_pickle_by_value(talad)

CYCLE = ["market_id", "lock_id", "market_day"]
STATUS = "market_id long, lock_id string, market_day date, leave_state string, sold boolean"


def cycle_events(leave: DataFrame, bookings: DataFrame, markets: DataFrame, delay: str) -> DataFrame:
    """Typed leave and booking rows with their market day; those written after their cycle had expired are left out.

    So are rows without a readable date or time of writing, which belong to no cycle. ``delay`` is how long a row may take to arrive.
    """
    leave = load_leave_sheet(leave)[0].filter(F.col("type").isin(*LEAVE_TYPES, *CANCEL_TYPES))
    away = F.when(F.col("type").isin(*LEAVE_TYPES), F.col("type"))
    leave = leave.select("market_id", "lock_id", "date", "created_at", "row_no", F.lit("leave").alias("kind"), away.alias("away"), F.lit(False).alias("sells"))
    sales = load_booking_sheet(bookings)[0].select(
        "market_id", "lock_id", "date", "created_at", "row_no", F.lit("booking").alias("kind"), F.lit(None).cast("string").alias("away"), (~F.col("cancelled")).alias("sells"))
    events = leave.withWatermark("created_at", delay).unionByName(sales.withWatermark("created_at", delay))
    events = events.join(markets.select("market_id", "weekday"), "market_id").withColumn("market_day", market_day(F.col("date"), F.col("weekday")))
    expires = cycle_expires_at(F.col("market_day"))
    return events.filter(F.col("created_at") <= expires).select(
        *CYCLE, "kind", "away", "sells", "created_at", F.unix_micros("created_at").alias("at"), "row_no",
        F.unix_millis(expires).alias("expires"))


class StallCycle(StatefulProcessor):
    """The last leave event and whether the stall was sold, for one stall and market day."""

    def init(self, handle) -> None:
        self.handle = handle
        self.status = handle.getValueState("status", "at long, row_no long, away string, sold boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        if self.status.exists():
            at, row_no, away, sold = self.status.get()
        else:
            at, row_no, away, sold = None, None, None, False
        for row in rows:
            place = row.at, row.row_no
            if row.kind == "leave" and (at is None or place > (at, row_no)):
                (at, row_no), away = place, row.away
            sold = sold or row.sells
            expires = row.expires
        self.status.update((at, row_no, away, sold))
        self.handle.registerTimer(expires)
        yield Row(market_id=key[0], lock_id=key[1], market_day=key[2], leave_state=away, sold=sold)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        self.status.clear()
        return iter(())

    def close(self) -> None:
        pass


def start_stall_status(leave: DataFrame, bookings: DataFrame, markets: DataFrame, out_dir: str, checkpoint_dir: str,
                       delay: str = "1 hour") -> StreamingQuery:
    """Follow streams of leave-log and booking rows; started again with the same folders, it goes on where it stopped."""
    events = cycle_events(leave, bookings, markets, delay).groupBy(*CYCLE)
    return start_updates(events.transformWithState(StallCycle(), STATUS, "Update", "EventTime"), out_dir, checkpoint_dir)


def read_stall_status(spark: SparkSession, out_dir: str) -> DataFrame:
    """The last known state of every stall and market day."""
    return latest_updates(read_updates(spark, out_dir), *CYCLE).select(*CYCLE, "leave_state", "sold")
