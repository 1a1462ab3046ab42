"""Leave and absence commands: one leave or absence row per stall-day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from talad.functions.dates import with_sheet_dates
from talad.functions.payload import jfield
from talad.functions.text import sheet_trim
from talad.operators.cleaning import dedupe_leave
from talad.operators.views import CANCEL_TYPES, LEAVE_TYPES
from talad.sources.requests import commands

STALL_DAY = ["market_id", "lock_id", "date"]
ROW = ["id", *STALL_DAY, "type", "note", "manager", "created_at"]


def _numbered(prefix: str, ts: Column) -> Column:
    return F.concat(F.lit(prefix), F.unix_millis(ts).cast("string"))


def apply_leave_commands(leave_typed: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply logLeave and clearLeaveForDate in seq order; ``(leave_rows, cancel_traces)``.

    A repeat overwrites the stall-day's row and keeps its id; a cancel removes it and leaves a trace; a clear removes it silently;
    lease_cancel always appends. Cancels and clears cut a stall-day's commands into runs. The first command of a run makes the
    row, the last one fills it, and the stored row belongs to the first run.
    """
    v = F.col("v")
    c = commands(requests, "logLeave", "clearLeaveForDate").filter(F.col("json_ok")).select(
        "seq", "market_id", "ts", "action",
        sheet_trim(F.coalesce(jfield(v, "$.data.lock_id"), jfield(v, "$.lockId"))).alias("lock_id"),
        F.coalesce(jfield(v, "$.data.date"), jfield(v, "$.date")).alias("_d"),
        F.lower(sheet_trim(jfield(v, "$.data.type"))).alias("type"),
        *[jfield(v, f"$.data.{name}").alias(name) for name in ("note", "manager", "zone", "shop")])
    c = with_sheet_dates(c, dates={"date": "_d"}).drop("_d")
    logs, clears = F.col("action") == "logLeave", F.col("action") == "clearLeaveForDate"
    sets = logs & F.col("type").isin(*LEAVE_TYPES)
    cancels = logs & F.col("type").isin(*CANCEL_TYPES)
    ended = c.filter(logs & (F.col("type") == "lease_cancel")).select(
        _numbered("LV", F.col("ts")).alias("id"), *STALL_DAY, "type", "note", "manager", F.col("ts").alias("created_at"))

    c = c.filter(F.col("date").isNotNull() & (sets | cancels | clears))
    before = Window.partitionBy(*STALL_DAY).orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    c = c.withColumn("_run", F.coalesce(F.count_if(cancels | clears).over(before), F.lit(0)))
    stored = dedupe_leave(leave_typed).select(*STALL_DAY, F.struct("id", "type", "note", "manager", "created_at", "zone", "shop").alias("_stored"))
    made = F.struct(_numbered("LV", F.col("ts")).alias("id"), "zone", "shop")
    filled = F.struct("type", "note", "manager", F.col("ts").alias("created_at"))
    runs = c.groupBy(*STALL_DAY, "_run").agg(
        F.min_by(F.when(sets, made), F.when(sets, F.col("seq"))).alias("_made"), F.max_by(F.when(sets, filled), F.when(sets, F.col("seq"))).alias("_filled"),
        F.max(F.when(cancels, F.struct("ts", "manager"))).alias("_cancel"), F.max(cancels | clears).alias("_over"))
    runs = runs.withColumn("_first", F.col("_run") == 0).join(stored.withColumn("_first", F.lit(True)), [*STALL_DAY, "_first"], "left")
    runs = runs.filter("_stored is not null or _made is not null")
    own = {name: F.coalesce(F.col("_stored")[name], F.col("_made")[name]) for name in ("id", "zone", "shop")}
    last = {name: F.when(F.col("_filled").isNotNull(), F.col("_filled")[name]).otherwise(F.col("_stored")[name]) for name in ("type", "note", "manager", "created_at")}

    untouched = stored.join(c.select(*STALL_DAY).distinct(), STALL_DAY, "left_anti").select(*STALL_DAY, "_stored.*").select(*ROW)
    left = runs.filter("not _over").select(own["id"].alias("id"), *STALL_DAY, *[value.alias(name) for name, value in last.items()])
    rows = untouched.unionByName(left).unionByName(leave_typed.filter("type = 'lease_cancel'").select(*ROW)).unionByName(ended)
    traces = runs.filter("_cancel is not null").select(
        _numbered("AC", F.col("_cancel.ts")).alias("id"), *STALL_DAY, last["type"].alias("type"), F.lit(None).cast("string").alias("note"),
        F.col("_cancel.manager").alias("manager"), F.col("_cancel.ts").alias("created_at"), own["zone"].alias("zone"), own["shop"].alias("shop"))
    return rows, traces
