"""Vendor-sheet changes: partial saves with the debt guard, deletions, moves, backfill, status refresh."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from talad.functions.numbers import MONEY, parse_count, parse_money
from talad.functions.payload import jfield
from talad.functions.text import sheet_trim
from talad.operators.folding import fold_in_order
from talad.operators.graph import connected_sets
from talad.operators.ordinals import next_ids, stable
from talad.operators.replay import none_if_nan, replay
from talad.sources.requests import commands
from talad.sources.sheets import live_vendors, parse_elec_special

STALL = ["market_id", "lock_id"]


def _saved_fields(data: Column) -> dict[str, Column]:
    """The vendor columns that a save can change, typed from its map of texts."""

    def text(key: str) -> Column:
        return F.coalesce(data[key], F.lit(""))

    def money(key: str) -> Column:
        return F.when(sheet_trim(text(key)) == "", F.lit(0).cast(MONEY)).otherwise(parse_money(data[key]))

    fields = {name: text(name) for name in ("zone", "name", "phone", "line", "product", "type", "unpaid_other_label")}
    fields |= {"status": F.lower(sheet_trim(text("status"))), "daily_rate": money("dailyRate")}
    fields |= {name: money(name) for name in ("unpaid_penalty", "unpaid_other")}
    fields |= {name: parse_count(text(name)) for name in ("elec_bulb", "elec_fan", "elec_small", "elec_large")}
    return fields | {"elec_special": parse_elec_special(text("elec_special"))[0]}


def apply_vendor_saves(vendors: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply saveVendor and registerVendorAccount in ``seq`` order: ``(guard_results, vendor_table)``.

    A field that a save gives replaces the stored one, even if it is empty; others stay. No save ends the tenancy of a vendor in debt, or
    makes an unpaid one active while debt is left. Whether a save is allowed depends on the status and debt that earlier
    ones left, so those three are folded in order; every other field is simply the last one given by an allowed save.
    """
    data = jfield(F.col("v"), "$.data", "map<string,string>")
    c = commands(requests, "saveVendor", "registerVendorAccount").select(
        "seq", "market_id", "ts", F.when(F.col("json_ok"), F.nullif(sheet_trim(data["lock"]), F.lit(""))).alias("lock_id"), data.alias("data"))
    fields = _saved_fields(F.col("data"))
    given = {name: F.map_contains_key("data", "dailyRate" if name == "daily_rate" else name) for name in fields}
    c = c.withColumns({f"_{name}": F.when(given[name], F.struct(value.alias("value"))) for name, value in fields.items()})

    guarded = ["status", "unpaid_penalty", "unpaid_other"]
    state = f"struct<exists:boolean,status:string,unpaid_penalty:{MONEY},unpaid_other:{MONEY}>"
    stored = vendors.select(*STALL, F.struct(F.lit(True), *guarded).cast(state).alias("_old"))
    nobody = F.struct(F.lit(False), F.lit("active"), F.lit(0), F.lit(0)).cast(state)
    usable = c.filter("lock_id is not null").join(stored, STALL, "left")

    def patched(old: Column, save: Column) -> dict[str, Column]:
        return {name: F.when(save[f"_{name}"].isNotNull(), save[f"_{name}"]["value"]).otherwise(old[name]) for name in guarded}

    def refusal(old: Column, save: Column) -> Column:
        def owes(row: dict[str, Column] | Column) -> Column:
            return F.coalesce(row["unpaid_penalty"] > 0, F.lit(False)) | F.coalesce(row["unpaid_other"] > 0, F.lit(False))

        new, unpaid = patched(old, save), F.coalesce(old["status"] == "unpaid", F.lit(False))
        ends = save["_status"].isNotNull() & (new["status"] == "terminated")
        return F.when(old["exists"] & ends & (unpaid | owes(old)), "debt_on_terminate").when(
            old["exists"] & unpaid & (new["status"] == "active") & owes(new), "debt_on_activate")

    def save_(old: Column, save: Column) -> Column:
        new = F.struct(F.lit(True), *patched(old, save).values()).cast(state)
        return F.when(refusal(old, save).isNull(), new).otherwise(old)

    found = stable(fold_in_order(usable, STALL, [f"_{name}" for name in guarded], F.coalesce(F.first("_old"), nobody), save_))
    c = c.join(found, "seq", "left")
    save = F.struct(*[f"_{name}" for name in guarded])
    reason = F.when(F.col("lock_id").isNull(), "bad_request").otherwise(refusal(F.col("state"), save))
    c = c.withColumns({"reason": reason, "new_status": F.when(F.col("lock_id").isNotNull(), patched(F.col("state"), save)["status"])})
    guard = c.select("seq", *STALL, F.when(F.col("state.exists"), F.col("state.status")).alias("old_status"), "new_status",
                     F.col("reason").isNull().alias("allowed"), "reason")

    last = [F.max_by(f"_{name}", F.when(given[name], F.col("seq"))).alias(f"_{name}") for name in fields]
    saves = c.filter("reason is null").groupBy(*STALL).agg(F.max_by("ts", "seq").alias("_last"), F.min_by("ts", "seq").alias("_first"), *last)
    after = vendors.withColumn("_stored", F.lit(True)).join(saves, STALL, "full_outer")
    new_vendor = {"type": F.lit("regular"), "status": F.lit("active")} | {name: F.lit(0) for name in fields if name.startswith(("daily", "unpaid_p", "elec_"))}
    new_vendor |= {"unpaid_other": F.lit(0), "elec_special": F.array()}

    def value(name: str) -> Column:
        default = new_vendor.get(name, F.lit("")).cast(vendors.schema[name].dataType)
        kept = F.when(F.col("_stored"), F.col(name)).otherwise(default)
        return F.when(F.col(f"_{name}").isNotNull(), F.col(f"_{name}")["value"]).otherwise(kept).cast(vendors.schema[name].dataType)

    after = after.withColumns({name: value(name) for name in fields if name in vendors.columns} | {
        "created_at": F.when(F.col("_stored"), F.col("created_at")).otherwise(F.col("_first")), "updated_at": F.coalesce("_last", "updated_at")})
    return guard, after.select(*vendors.columns)


def delete_vendors(vendors: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove debt-free vendors; ``(results, vendor_table)``."""
    c = commands(requests, "deleteVendor").select(
        "seq", "market_id", sheet_trim(jfield(F.col("v"), "$.lockId")).alias("lock_id"))
    debt = (F.col("status") == "unpaid") | (F.col("unpaid_penalty") > 0) | (F.col("unpaid_other") > 0)
    st = vendors.select("market_id", "lock_id", debt.alias("_debt"))
    j = c.join(st, ["market_id", "lock_id"], "left").withColumn(
        "_rk", F.row_number().over(Window.partitionBy("market_id", "lock_id").orderBy("seq")))
    reason = (F.when(F.col("_debt").isNull(), "not_found").when(F.col("_debt"), "has_debt")
              .when(F.col("_rk") > 1, "not_found"))
    res = j.select("seq", "market_id", "lock_id", reason.isNull().alias("accepted"), reason.alias("reason"))
    gone = res.filter("accepted").select("market_id", "lock_id")
    return res, vendors.join(gone, ["market_id", "lock_id"], "left_anti")


_MOVE_SCHEMA = ("seq long, market_id long, from_lock string, to_lock string, accepted boolean, reason string, "
                "vendor_lock string, status string")


def _move_step(c: pd.DataFrame, s: pd.DataFrame) -> pd.DataFrame:
    """One row per move, and one without ``seq`` per changed stall: whose vendor it has now, and the status."""
    table = {r["lock_id"]: {**r, "vendor_lock": r["lock_id"]} for r in s.to_dict("records")}
    changed = set()
    out = []
    for r in c.itertuples(index=False):
        src, dst = r.from_lock, r.to_lock
        a, b = table.get(src), table.get(dst)
        if src == dst:
            reason = "same_stall"
        elif a is None:
            reason = "not_found"
        elif b is not None and b.get("status") != "terminated":
            reason = "occupied"
        elif a.get("status") == "unpaid" or (none_if_nan(a.get("unpaid_penalty")) or 0) > 0 \
                or (none_if_nan(a.get("unpaid_other")) or 0) > 0:
            reason = "has_debt"
        else:
            reason = None
            moved = dict(a)
            moved["status"] = "active"
            table[dst] = moved
            a["status"] = "terminated"
            changed |= {src, dst}
        out.append((r.seq, r.market_id, src, dst, reason is None, reason, None, None))
    market = c["market_id"].iloc[0]
    out += [(None, market, None, lock, None, None, table[lock]["vendor_lock"], table[lock]["status"]) for lock in changed]
    return pd.DataFrame(out, columns=[f.split(" ")[0] for f in _MOVE_SCHEMA.split(", ")])


def move_vendors(vendors: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Copy a vendor to an empty or terminated stall and terminate the source; debtors are refused.

    Returns ``(results, vendors)``. Moves can chain, so those that share stalls are replayed together, and only those: a group
    is a connected set of stalls, however many moves a market has.
    """
    c = commands(requests, "moveVendorLock").select(
        "seq", "market_id", sheet_trim(jfield(F.col("v"), "$.data.from")).alias("from_lock"),
        sheet_trim(jfield(F.col("v"), "$.data.to")).alias("to_lock"))
    named = c.select("market_id", F.col("from_lock").alias("lock_id")).unionByName(
        c.select("market_id", F.col("to_lock").alias("lock_id"))).distinct()
    st = vendors.join(named, STALL, "left_semi").select(*STALL, "status", "unpaid_penalty", "unpaid_other")

    def stall(lock: str) -> Column:
        return F.concat_ws(" ", "market_id", lock)

    sets = connected_sets(c.select(stall("from_lock").alias("a"), stall("to_lock").alias("b"))).withColumnRenamed("root", "stalls")
    c = c.withColumn("node", stall("from_lock")).join(sets, "node").drop("node")
    st = st.withColumn("node", stall("lock_id")).join(sets.select("node", F.concat("stalls").alias("stalls")), "node").drop("node")
    moves = stable(replay(c, st, ["market_id", "stalls"], _move_step, _MOVE_SCHEMA))
    results = moves.filter("seq is not null").drop("vendor_lock", "status")
    now = moves.filter("seq is null").select("market_id", "vendor_lock", F.col("to_lock").alias("lock_id"), "status")
    moved = vendors.withColumnRenamed("lock_id", "vendor_lock").drop("status").join(now, ["market_id", "vendor_lock"])
    kept = vendors.join(now, ["market_id", "lock_id"], "left_anti")
    return results, kept.unionByName(moved.select(*vendors.columns))


def backfill_leases(vendors: DataFrame, leases: DataFrame, as_of: str = "2027-01-01") -> DataFrame:
    """A debt-free lease for every live vendor whose stall has no open lease."""
    open_l = leases.filter(F.col("ended_at").isNull()).select("market_id", "lock_id")
    return live_vendors(vendors).join(open_l, ["market_id", "lock_id"], "left_anti").select(
        "market_id", "lock_id", "zone", F.col("name").alias("vendor_name"), "product",
        F.lit(as_of).cast("date").alias("started_on"))


def with_new_leases(leases: DataFrame, new: DataFrame) -> DataFrame:
    """The lease table with new leases, numbered after its highest id by market and stall."""
    new = next_ids(new, ["market_id", "lock_id"], leases).withColumnRenamed("new_id", "id")
    return leases.unionByName(new, allowMissingColumns=True)


def with_status(vendors: DataFrame, refreshed: DataFrame) -> DataFrame:
    """The vendor table with the statuses of :func:`refresh_vendor_status`."""
    new = refreshed.select("market_id", "lock_id", "new_status")
    return vendors.join(new, ["market_id", "lock_id"], "left").withColumn(
        "status", F.coalesce("new_status", "status")).select(*vendors.columns)


def refresh_vendor_status(vendors: DataFrame, leases: DataFrame, charges: DataFrame) -> DataFrame:
    """unpaid when the stall's open lease has an open charge, else active; terminated vendors left out."""
    open_l = leases.filter(F.col("ended_at").isNull()).select(F.col("id").alias("lease_id"), "market_id", "lock_id")
    owing = charges.filter(F.col("paid_amount") < F.col("amount")).select("lease_id").distinct() \
        .join(open_l, "lease_id").select("market_id", "lock_id", F.lit(True).alias("_owes")).distinct()
    v = live_vendors(vendors).join(owing, ["market_id", "lock_id"], "left")
    new = F.when(F.coalesce(F.col("_owes"), F.lit(False)), "unpaid").otherwise("active")
    return v.select("market_id", "lock_id", F.col("status").alias("old_status"), new.alias("new_status"),
                    F.coalesce(F.col("status") != new, F.lit(True)).alias("changed"))
