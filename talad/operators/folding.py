"""Ordered folds over the commands of one key, inside the JVM.

For rules in which a command sees what earlier ones left behind, such as a balance. A key's commands, of a
stall for example, are gathered into one sorted array and folded there, so no Python worker is started and no
group is larger than one key's own commands.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F


def fold_in_order(commands: DataFrame, key: list[str], fields: list[str], start: Column, step: Callable[[Column, Column], Column]) -> DataFrame:
    """What each command finds: seq, state.

    ``start`` is an aggregate over a key's commands that gives the state before the first; ``step(state, command)`` gives
    the state after a command and must keep its type. A command has the named ``fields``. Keys may be NULL.
    """
    groups = commands.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("seq", *fields))).alias("_all"), start.alias("_start"))

    def next_(done: Column, command: Column) -> Column:
        found = F.struct(command["seq"].alias("seq"), done["now"].alias("state"))
        return F.struct(step(done["now"], command).alias("now"), F.concat(done["found"], F.array(found)).alias("found"))

    state = groups.schema["_start"].dataType.simpleString()
    begin = F.struct(F.col("_start").alias("now"), F.array().cast(f"array<struct<seq:bigint,state:{state}>>").alias("found"))
    return groups.select(F.explode(F.aggregate("_all", begin, next_, lambda done: done["found"])).alias("_one")).select("_one.*")
