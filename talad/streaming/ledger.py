"""Lease balances kept current from the request log as it arrives.

The ledger of a stall (its leases, charges and payments) lives in Spark's state store, keyed by market and stall, so a
payment is checked against everything that was applied before it, across restarts. The stored tables are the starting
state. Requests are parsed in the JVM; only the rules that depend on earlier outcomes run in Python, on the lines of one stall.
Every micro-batch writes to its own folder, named by its number and overwritten if the batch runs again.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession, functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

import talad
from talad.functions.charges import DEFAULT_OPENING_TYPE, ELECTRIC_MARK, RENT_TYPE, charge_code
from talad.functions.dates import local_day, local_month, with_sheet_dates
from talad.functions.numbers import SUM, parse_money, parse_money_or_zero
from talad.functions.payload import jfield
from talad.functions.text import blank_to_null, sheet_trim
from talad.operators.ledger import account_balances
from talad.operators.ledger_commands import PAYMENT_METHODS
from talad.operators.ordinals import next_ids
from talad.operators.replay import from_cents, to_cents
from talad.sources.requests import LEDGER_ACTIONS, request_lock_id, with_payload
from talad.streaming.state import latest_updates, read_updates, start_updates

cloudpickle.register_pickle_by_value(talad)

STALL = ["market_id", "lock_id"]
POSTED = "array<struct<lock_id:string,billing_month:string,type:string,description:string,amount:string>>"
CHARGE = ["lease", "id", "month", "type", "description", "code", "amount", "paid"]
CHARGES = "array<struct<lease:long,id:long,month:string,type:string,description:string,code:string,amount:long,paid:long>>"
#: What a stall's state holds besides its payments. Leases opened by the stream are numbered by minus their request until read.
LEDGER = f"lease long, leases array<long>, last long, seen array<long>, charges {CHARGES}"
PART = "array<struct<charge:long,amount:long>>"
UPDATE = "market_id long, lock_id string, seq long, reason string, lease long, outstanding long, electric long"


def ledger_lines(requests: DataFrame, payments: DataFrame, leases: DataFrame) -> DataFrame:
    """Ledger requests as one line per stall and posted charge: seq, pos, action, and the fields of that action.

    A reversal names only its payment, whose lease gives the stall. A line has a ``reason`` if the request fails by itself.
    """
    v = F.col("v")
    c = with_payload(requests.filter(F.col("action").isin(*LEDGER_ACTIONS))).select(
        "seq", "market_id", "ts", "action", "json_ok", request_lock_id(v).alias("_lock"),
        jfield(v, "$.data.payment_id").try_cast("long").alias("payment_id"), jfield(v, "$.data.reason").alias("_why"),
        to_cents(parse_money_or_zero(jfield(v, "$.data.amount"))).alias("paying"), jfield(v, "$.data.method").alias("_method"),
        jfield(v, "$.data.start_date").alias("_start"),
        F.posexplode_outer(F.coalesce(jfield(v, "$.data.rows", POSTED), jfield(v, "$.data.charges", POSTED))).alias("pos", "line"))
    c = with_sheet_dates(c.withColumn("_month", F.col("line.billing_month")), dates={"_day": "_start"}, months={"_billed": "_month"})
    registers = F.col("action") == "registerVendorAccount"
    type_ = F.coalesce("line.type", F.when(registers, DEFAULT_OPENING_TYPE).otherwise(RENT_TYPE))
    month = F.when(registers, F.trunc(F.coalesce("_day", local_day(F.col("ts"))), "month")).otherwise(F.coalesce("_billed", local_month(F.col("ts"))))
    blank = sheet_trim(F.coalesce("line.amount", F.lit(""))) == ""
    lock = F.when(F.col("action") == "ensureVendorCharges", F.col("line.lock_id")).otherwise(F.col("_lock"))

    paid = payments.join(leases.select(F.col("id").alias("lease_id"), F.col("lock_id").alias("_paid_lock")), "lease_id")
    paid = paid.select(F.col("id").cast("string").alias("_paid"), F.col("market_id").alias("_paid_market"), "_paid_lock")
    reverses = F.col("action") == "reverseVendorPayment"
    # Requests without a payment get a key of their own that meets none: with a null key all would be shuffled to one task.
    own = F.concat(F.lit("seq "), F.coalesce(F.col("seq").cast("string"), F.lit("")))
    c = c.withColumn("_paid", F.coalesce(F.col("payment_id").cast("string"), own)).join(paid, "_paid", "left")
    reason = F.when(~F.col("json_ok"), "bad_json").when(reverses, F.when(
        F.coalesce(F.length(sheet_trim(F.col("_why"))) < 4, F.lit(True)), "short_reason").when(F.col("_paid_lock").isNull(), "no_payment"))
    reason = reason.when((F.col("action") == "recordVendorPayment") & (F.col("paying") <= 0), "bad_amount").when(
        (F.col("action") == "recordVendorPayment") & ~F.coalesce(F.col("_method").isin(*PAYMENT_METHODS), F.lit(False)), "bad_method")
    return c.select(
        F.when(reverses, F.coalesce("_paid_market", "market_id")).otherwise(F.col("market_id")).alias("market_id"),
        F.coalesce(blank_to_null(F.when(reverses, F.col("_paid_lock")).otherwise(lock)), F.lit("")).alias("lock_id"),
        "seq", F.coalesce("pos", F.lit(-1)).alias("pos"), "action", reason.alias("reason"), "payment_id", "paying",
        month.cast("string").alias("month"), type_.alias("type"), F.coalesce("line.description", F.lit("")).alias("description"),
        charge_code(type_).alias("code"),
        to_cents(F.when(blank, F.lit(0)).otherwise(parse_money(F.col("line.amount")))).alias("amount"))


def starting_state(leases: DataFrame, charges: DataFrame, payments: DataFrame, allocations: DataFrame) -> DataFrame:
    """The stored ledger as one row per stall: its open lease, all its leases, their charges, and what each payment paid."""
    stall_of = leases.select(F.col("id").alias("lease_id"), *STALL)
    owed = charges.select("lease_id", F.struct(
        F.col("lease_id").alias("lease"), "id", F.col("billing_month").cast("string").alias("month"), F.col("charge_type").alias("type"),
        "description", charge_code(F.col("charge_type")).alias("code"), to_cents(F.col("amount")).alias("amount"),
        to_cents(F.col("paid_amount")).alias("paid")).alias("charge"))
    owed = owed.join(stall_of, "lease_id").groupBy(*STALL).agg(F.sort_array(F.collect_list("charge")).alias("charges"))
    parts = allocations.groupBy("payment_id").agg(F.collect_list(F.struct(
        F.col("charge_id").alias("charge"), to_cents(F.col("amount")).alias("amount"))).alias("parts"))
    paid = payments.join(stall_of.withColumnRenamed("market_id", "_m").withColumnRenamed("lock_id", "_l"), "lease_id")
    paid = paid.select(F.col("_m").alias("market_id"), F.col("_l").alias("lock_id"), F.col("id").alias("payment_id")).join(parts, "payment_id", "left")
    paid = paid.groupBy(*STALL).agg(F.collect_list(F.struct(
        F.col("payment_id").alias("id"), F.coalesce("parts", F.array().cast(PART)).alias("parts"))).alias("payments"))
    let = leases.groupBy(*STALL).agg(F.max(F.when(F.col("ended_at").isNull(), F.col("id"))).alias("lease"), F.collect_list("id").alias("leases"))
    return let.join(owed, STALL, "left").join(paid, STALL, "left")


class StallLedger(StatefulProcessor):
    """Applies a stall's requests in ``seq`` order; yields rejects, and the balance of every lease that changed."""

    def init(self, handle) -> None:
        self.ledger = handle.getValueState("ledger", LEDGER)
        self.payments = handle.getMapState("payments", "id long", f"parts {PART}")

    def handleInitialState(self, key, initialState, timerValues) -> None:
        start = initialState
        self.ledger.update((start.lease, start.leases, -1, [], [tuple(c[name] for name in CHARGE) for c in start.charges or []]))
        for payment in start.payments or []:
            self.payments.updateValue((payment["id"],), ([(p["charge"], p["amount"]) for p in payment["parts"]],))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        stored = self.ledger.get() if self.ledger.exists() else (None, [], -1, [], [])
        self.lease, last, seen = stored[0], stored[2], set(stored[3])
        self.leases, self.charges = list(stored[1]), [dict(zip(CHARGE, c, strict=True)) for c in stored[4]]
        self.changed: set[int] = set()

        def row(seq: int, reason: str | None = None, lease: int | None = None, owed: tuple = (None, None)) -> Row:
            return Row(market_id=key[0], lock_id=key[1], seq=seq, reason=reason, lease=lease, outstanding=owed[0], electric=owed[1])

        requests: dict[int, dict[int, Row]] = {}
        for line in rows:
            requests.setdefault(line.seq, {})[line.pos] = line
        for seq in sorted(requests.keys() - seen):
            seen.add(seq)
            lines = [line for _, line in sorted(requests[seq].items())]
            reason = "out_of_order" if seq < last else lines[0].reason or self.apply(lines)
            last = max(last, seq)
            if reason:
                yield row(seq, reason)
        for lease in sorted(self.changed):
            yield row(last, lease=lease, owed=(self.owed(lease), self.owed(lease, ELECTRIC_MARK)))
        charges = [tuple(charge[name] for name in CHARGE) for charge in self.charges]
        self.ledger.update((self.lease, self.leases, last, sorted(seen), charges))

    def close(self) -> None:
        pass

    def owed(self, lease: int, mark: str = "") -> int:
        return sum(c["amount"] - c["paid"] for c in self.charges if c["lease"] == lease and mark in (c["type"] or ""))

    def apply(self, lines: list[Row]) -> str | None:
        """Change the ledger by one request, or say why not."""
        first = lines[0]
        if first.action == "registerVendorAccount":
            if not first.lock_id:
                return "no_stall"
            if self.lease is None:
                self.lease = -first.seq
                self.leases.append(self.lease)
            self.changed.add(self.lease)
        elif first.action == "reverseVendorPayment":
            return self.reverse(first.payment_id)
        elif self.lease is None:
            return "no_lease"
        elif first.action == "recordVendorPayment":
            return self.pay(first.paying)
        elif first.action == "closeVendorLease":
            if self.owed(self.lease):
                return "has_debt"
            self.lease = None
            return None
        for line in lines:
            self.post(line, restate=first.action == "ensureVendorCharges" and line.code in ("rent", "electric"))
        return None

    def post(self, line: Row, restate: bool) -> None:
        """Add a charge once; a restated one takes the place of its month's rent or electricity, never below what was paid."""
        if line.amount is None or line.amount < 0:
            return
        month = [c for c in self.charges if c["lease"] == self.lease and c["month"] == line.month]
        text = {"type": line.type, "description": line.description, "code": line.code}
        same = next((c for c in month if c["code"] == line.code), None) if restate else None
        if same:
            same.update(text, amount=max(line.amount, same["paid"]))
        elif line.amount and not any((c["type"], c["description"]) == (line.type, line.description) for c in month):
            self.charges.append({"lease": self.lease, "id": None, "month": line.month, "amount": line.amount, "paid": 0, **text})
        self.changed.add(self.lease)

    def pay(self, amount: int) -> str | None:
        """Spread a payment over open charges, the oldest month first."""
        if amount > self.owed(self.lease):
            return "over_balance"
        for charge in sorted((c for c in self.charges if c["lease"] == self.lease), key=lambda c: c["month"]):
            part = min(amount, charge["amount"] - charge["paid"])
            charge["paid"] += part
            amount -= part
        self.changed.add(self.lease)
        return None

    def reverse(self, payment: int) -> str | None:
        """Give back what a payment paid; later payments stay where they are."""
        if not self.payments.containsKey((payment,)):
            return "no_payment"
        back = dict(tuple(part) for part in self.payments.getValue((payment,))[0])
        for charge in self.charges:
            if charge["id"] in back:
                charge["paid"] = max(charge["paid"] - back[charge["id"]], 0)
                self.changed.add(charge["lease"])
        self.payments.removeKey((payment,))
        return None


def start_ledger(requests: DataFrame, leases: DataFrame, charges: DataFrame, payments: DataFrame, allocations: DataFrame,
                 out_dir: str, checkpoint_dir: str) -> StreamingQuery:
    """Apply a stream of requests to the stored ledger; started again with the same folders, it goes on where it stopped.

    Repeated deliveries of a ``seq`` are dropped however late they come. A request with a lower ``seq`` than one already applied
    to its stall is rejected as ``out_of_order``. Nothing expires. Runs until all that has arrived is applied.
    """
    ledger_payments = payments.filter("lease_id is not null").select("id", "market_id", "lease_id")
    # Only the first batch of a checkpoint folder reads the starting state.
    start = starting_state(leases, charges, ledger_payments, allocations).groupBy(*STALL)
    lines = ledger_lines(requests, ledger_payments, leases).groupBy(*STALL)
    updates = lines.transformWithState(StallLedger(), UPDATE, "Update", "None", start)
    return start_updates(updates, out_dir, checkpoint_dir)


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Requests that changed nothing: seq, reason. A request for several stalls has a row for each that refused it."""
    return read_updates(spark, out_dir).filter("reason is not null").select(*STALL, "seq", "reason")


def read_balances(spark: SparkSession, out_dir: str, leases: DataFrame, charges: DataFrame) -> DataFrame:
    """What every lease owes after the requests applied so far; leases that no request touched owe what is stored.

    Leases that the stream opened are numbered after the stored ones, in the order of their requests.
    """
    updates = latest_updates(read_updates(spark, out_dir).filter("reason is null"), "lease").select(
        *STALL, "lease", from_cents(F.col("outstanding"), SUM).alias("_owed"), from_cents(F.col("electric"), SUM).alias("_electric"))
    stored = account_balances(leases, charges, include_closed=True).join(updates.drop(*STALL).withColumnRenamed("lease", "lease_id"), "lease_id", "left")
    stored = stored.select("lease_id", *STALL, F.coalesce("_owed", "outstanding").alias("outstanding"),
                           F.coalesce("_electric", "outstanding_electric").alias("outstanding_electric"))
    opened = next_ids(updates.filter("lease < 0").withColumn("_seq", -F.col("lease")), ["_seq"], leases).select(
        F.col("new_id").alias("lease_id"), *STALL, F.col("_owed").alias("outstanding"), F.col("_electric").alias("outstanding_electric"))
    return stored.unionByName(opened).withColumn("outstanding_other", (F.col("outstanding") - F.col("outstanding_electric")).cast(SUM))
