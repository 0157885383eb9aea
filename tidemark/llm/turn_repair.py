"""The cheapest edits that give a conversation alternating turns, by dynamic programming with checkpoints.

A repaired conversation is empty or a system turn, if any, and then user and assistant turns in pairs. What the rows from
some point on cost depends only on the last role before them, so a small vector of costs stands for all that follows.
These vectors are kept at checkpoints only, the ends of blocks of about the square root of the longest conversation. Each
block is worked out again from its checkpoint when the edits are chosen walking forwards. Blocks are spread over all
tasks, so a conversation of any length is shared between them.
"""

from __future__ import annotations

from math import isqrt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType

from tidemark.llm.tables import stored

#: The last role so far: none, system, user, assistant. BEHIND_END is what an end costs after each: a missing turn is put in for 2.
NONE, SYSTEM, USER, ASSISTANT = range(4)
BEHIND_END = (0, 4, 2, 0)
#: The role that a turn put in or given another role has.
NEXT = (USER, USER, ASSISTANT, USER)
INITIALS = "-sua"
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
FAR = 1 << 40
#: Shorter conversations are one block.
LEAST_BLOCK = 256

Costs = tuple[int, ...]


def _moves(last: int, initial: str, fault: str) -> list[tuple[str, int, int]]:
    """What can be done with a row, in ASCII order: (edit, cost, last role then)."""
    moves = [("D", DELETE, last)]
    if fault != "x":
        extra = TRUNCATED if fault == "t" else 0
        role = INITIALS.find(initial)
        if role == NEXT[last] or (role == SYSTEM and last == NONE):
            moves.append(("K", extra, role))
        moves.append(("R", REROLE + extra, NEXT[last]))
    return moves


#: Costs before a row by the row and the costs behind it, the least of them taken off. They are few, whatever the conversations.
_KNOWN: dict[tuple, Costs] = {}


def _before(initial: str, fault: str, behind: Costs) -> Costs:
    """The cheapest costs from a row on, from those behind it."""
    least = min(behind)
    above = tuple(FAR if c >= FAR else c - least for c in behind)
    key = (initial, fault, above)
    if key not in _KNOWN:
        costs = [min(cost + above[then] for _, cost, then in _moves(last, initial, fault)) for last in range(4)]
        for _ in range(2):
            costs = [min(costs[last], INSERT + costs[NEXT[last]]) for last in range(4)]
        _KNOWN[key] = tuple(costs)
    return tuple(FAR if c >= FAR else c + least for c in _KNOWN[key])


def crossing_costs(initials: str, faults: str) -> list[int]:
    """What a block costs at least for each last role before it and each after it (16 numbers)."""
    columns = []
    for then in range(4):
        behind: Costs = tuple(0 if last == then else FAR for last in range(4))
        for row in zip(reversed(initials), reversed(faults)):
            behind = _before(*row, behind)
        columns.append(behind)
    return [columns[then][last] for last in range(4) for then in range(4)]


def checkpoints(crossings: list[list[int]]) -> list[Costs]:
    """The costs behind each block of a conversation, from the blocks' crossing costs."""
    behind: Costs = BEHIND_END
    found = [behind]
    for block in reversed(crossings[1:]):
        behind = tuple(min(block[4 * last + then] + behind[then] for then in range(4)) for last in range(4))
        found.append(behind)
    return found[::-1]


def block_edits(initials: str, faults: str, behind: Costs, last: int, closing: bool) -> tuple[list[str], int]:
    """The cheapest edits of a block, the ASCII-least of them, and the last role then.

    Each row has its edits with the role that each leads to, as in "IuKa"; a closing block's last row also has the turns put in
    at the end.
    """
    vectors = [behind]
    for row in zip(reversed(initials), reversed(faults)):
        vectors.append(_before(*row, vectors[-1]))
    vectors.reverse()
    found = []
    for i, row in enumerate(zip(initials, faults)):
        edits = ""
        while True:
            least, after = vectors[i][last], vectors[i + 1]
            fitting = {edit: then for edit, cost, then in _moves(last, *row) if cost + after[then] == least}
            if INSERT + vectors[i][NEXT[last]] == least:
                fitting["I"] = NEXT[last]
            edit = min(fitting)
            last = fitting[edit]
            edits += edit + INITIALS[last]
            if edit != "I":
                break
        found.append(edits)
    while closing and BEHIND_END[last]:
        last = NEXT[last]
        found[-1] += "I" + INITIALS[last]
    return found, last


@F.pandas_udf(ArrayType(LongType()))
def _crossing(initials: pd.Series, faults: pd.Series) -> pd.Series:
    return pd.Series([crossing_costs(*row) for row in zip(initials, faults)], dtype=object)


@F.pandas_udf(ArrayType(ArrayType(LongType())))
def _checkpoints(crossings: pd.Series) -> pd.Series:
    return pd.Series([[list(costs) for costs in checkpoints(list(blocks))] for blocks in crossings], dtype=object)


@F.pandas_udf(ArrayType(IntegerType()))
def _exits(initials: pd.Series, faults: pd.Series, behind: pd.Series) -> pd.Series:
    """The last role behind a block for each one before it."""
    return pd.Series([[block_edits(*row[:2], tuple(row[2]), last, False)[1] for last in range(4)]
                      for row in zip(initials, faults, behind)], dtype=object)


@F.pandas_udf(ArrayType(StringType()))
def _edits(initials: pd.Series, faults: pd.Series, behind: pd.Series, last: pd.Series, closing: pd.Series) -> pd.Series:
    return pd.Series([block_edits(i, f, tuple(b), r, c)[0] for i, f, b, r, c in zip(initials, faults, behind, last, closing)], dtype=object)


def faulty_rows(conversations: DataFrame) -> DataFrame:
    """The distinct rows with their number of `copies` and their `fault`: blank, duplicate, truncated or null.

    A row with the role and text of an earlier turn is a duplicate. So are all copies of a row but the first, which
    `fault` does not tell. A text is truncated when its last character, white space aside, is none of `.!?`.
    """
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).groupBy(
        "conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    turn = F.struct(F.col("turn").isNotNull().alias("numbered"), "turn")
    repeated = rows.groupBy("conv_id", "role", "text").agg(F.min(turn).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same = F.col("r.conv_id").eqNullSafe(F.col("f.conv_id")) & F.expr("r.role = f.role and r.text = f.text")
    ending = F.rtrim("text", F.lit(" \t\n\v\f\r"))
    fault = F.when(ending == "", "blank").when(turn != F.col("first"), "duplicate").when(~F.substring(ending, -1, 1).isin(*".!?"), "truncated")
    return rows.alias("r").join(repeated.alias("f"), same, "left").select("r.*", "first").select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"))


def _sorted_list(*columns: str | Column) -> Column:
    return F.array_sort(F.collect_list(F.struct(*columns)))


def repair_turns(conversations: DataFrame) -> DataFrame:
    """What to do with each row of `conversations` (conv_id, turn, role, text), at the least cost for its conversation.

    Keeping a row is free, a new role costs 2, deleting 3 and putting in an empty turn 2. Blank and duplicate rows must go;
    a truncated row costs 1 more if it stays. Of equally cheap repairs the one whose edits come first in ASCII order is taken.

    One row per distinct input row: conv_id, turn, role, text, copies, fault, `place` (increasing through a conversation),
    `edits` (letters of Delete, Insert, Keep and Rerole, with a D for each further copy) and `repaired`, the turns (role,
    text) that take the row's place. Rows go by turn, null first, then role and text. Null roles and texts are empty ones;
    rows without a conv_id are one conversation. An empty table gives no rows, and other columns are ignored.
    """
    order = ["conv_id", "turn", "role", "text"]
    # Partitions follow each other in this order, so the ids do too, and a long conversation spans several partitions.
    rows = stored(faulty_rows(conversations).repartitionByRange(*order).sortWithinPartitions(*order).withColumn(
        "place", F.monotonically_increasing_id()), "turns")
    longest = rows.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    block = F.floor(F.col("place") / max(LEAST_BLOCK, isqrt(longest) + 1)).alias("block")
    initial = F.substring("role", 1, 1)
    blocks = rows.groupBy("conv_id", block).agg(_sorted_list(
        "place", F.when(initial.isin(*"sua"), initial).otherwise("-").alias("initial"),
        F.when(F.col("fault") == "truncated", "t").when(F.col("fault").isNotNull(), "x").otherwise(".").alias("fault")).alias("rows")).select(
        "conv_id", "block", F.col("rows.place").alias("places"), F.array_join("rows.initial", "").alias("initials"), F.array_join("rows.fault", "").alias("faults"))
    blocks = stored(blocks.withColumn("crossing", _crossing("initials", "faults")), "turn-blocks")

    key = ["conv_id", "block"]
    whole = blocks.groupBy("conv_id").agg(_sorted_list("block", "crossing").alias("b"))
    behind = whole.select("conv_id", F.explode(F.arrays_zip(F.col("b.block").alias("block"), _checkpoints("b.crossing").alias("behind"))).alias("c"),
                          F.element_at("b.block", -1).alias("end")).select("conv_id", "c.block", "c.behind", (F.col("c.block") == F.col("end")).alias("closing"))
    ready = stored(_joined(blocks.drop("crossing"), behind, key).withColumn("exits", _exits("initials", "faults", "behind")), "turn-checkpoints")
    # A block starts after the role that the one before it ended with.
    entries = F.aggregate("b.exits", F.array(F.lit(NONE)), lambda before, exits: F.concat(before, F.array(exits[F.element_at(before, -1)])))
    entered = ready.groupBy("conv_id").agg(_sorted_list("block", "exits").alias("b")).select("conv_id", F.explode(F.arrays_zip(
        F.col("b.block").alias("block"), F.slice(entries, F.lit(1), F.size("b")).alias("last"))).alias("c")).select("conv_id", "c.*")
    done = _joined(ready, entered, key).select(F.explode(F.arrays_zip(
        "places", _edits("initials", "faults", "behind", "last", "closing").alias("edits"))).alias("e")).select(F.col("e.places").alias("place"), F.col("e.edits").alias("coded"))

    steps = F.transform(F.sequence(F.lit(1), F.length("coded"), F.lit(2)), lambda i: F.struct(
        F.substring("coded", i, F.lit(1)).alias("edit"), F.when(F.substring("coded", i + 1, F.lit(1)) == "u", "user").otherwise("assistant").alias("role")))
    turns = F.transform(F.filter("steps", lambda s: s["edit"] != "D"), lambda s: F.struct(
        F.when(s["edit"] == "K", F.col("role")).otherwise(s["role"]).alias("role"), F.when(s["edit"] == "I", "").otherwise(F.col("text")).alias("text")))
    # Further copies go right behind the row, before turns that are put in at the end.
    edits = F.array_join("steps.edit", "")
    own = F.rtrim(edits, F.lit("I"))
    edits = F.concat(own, F.expr("repeat('D', cast(copies - 1 as int))"), F.substring(edits, F.length(own) + 1, F.length(edits)))
    return rows.join(done, "place").withColumn("steps", steps).select(*order, "copies", "fault", "place", edits.alias("edits"), turns.alias("repaired"))


def _joined(left: DataFrame, right: DataFrame, key: list[str]) -> DataFrame:
    """An inner join on `key` in which null equals null."""
    renamed = right.withColumnsRenamed({k: f"other_{k}" for k in key})
    same = [left[k].eqNullSafe(renamed[f"other_{k}"]) for k in key]
    return left.join(renamed, same).drop(*[f"other_{k}" for k in key])


def repair_report(repaired: DataFrame) -> DataFrame:
    """Each conversation's faults and repair, from the rows of `repair_turns`.

    conv_id, gaps (numbers missing between its turns), blank, duplicate, truncated, illegal (neighbouring rows that are no system
    and user, user and assistant or assistant and user), cost, audit (all edits in order, a letter each).
    """
    fault, copies = F.col("fault"), F.col("copies")
    more, own = copies - 1, F.coalesce("fault", F.lit(""))
    stays = F.when((fault == "truncated") & F.col("edits").rlike("[KR]"), TRUNCATED).otherwise(0)
    cost = F.length(F.translate("edits", "IKR", "")) * DELETE + F.length(F.translate("edits", "DK", "")) * INSERT + stays
    # Rows are paired within stretches of places first and then from stretch to stretch, so no task sorts a whole conversation.
    initial = F.substring("role", 1, 1).alias("initial")
    stretch = repaired.groupBy("conv_id", F.floor(F.col("place") / 4096).alias("stretch")).agg(
        F.transform(_sorted_list("place", initial), lambda r: r["initial"]).alias("initials"),
        F.min("turn").alias("low"), F.max("turn").alias("high"), F.sum(F.when(own == "blank", copies).otherwise(0)).alias("blank"),
        F.sum(F.when(own == "duplicate", copies).when(own != "blank", more).otherwise(0)).alias("duplicate"),
        F.count_if(own == "truncated").alias("truncated"), F.sum(more).alias("more"), F.sum(cost).alias("cost"),
        F.array_join(F.transform(_sorted_list("place", "edits"), lambda r: r["edits"]), "").alias("audit"))

    def wrong(initials: Column) -> Column:
        return F.size(F.filter(F.zip_with(F.slice(initials, F.lit(1), F.size(initials) - 1), F.slice(initials, F.lit(2), F.size(initials)), lambda left, right: F.concat(left, right)),
                               lambda pair: ~pair.isin("su", "ua", "au")))

    stretch = stretch.withColumn("inner", wrong(F.col("initials")) + F.col("more")).withColumn("ends", F.struct(F.element_at("initials", 1).alias("a"), F.element_at("initials", -1).alias("z")))
    whole = stretch.groupBy("conv_id").agg(
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated", "cost", "inner")), F.min("low").alias("low"), F.max("high").alias("high"),
        _sorted_list("stretch", "ends", "audit").alias("s"))
    seams = F.zip_with(F.slice("s.ends", F.lit(1), F.size("s") - 1), F.slice("s.ends", F.lit(2), F.size("s")), lambda left, right: F.concat(left["z"], right["a"]))
    numbered = repaired.where("turn is not null").select("conv_id", "turn").distinct().groupBy("conv_id").agg(F.count(F.lit(1)).alias("turns"))
    gaps = F.coalesce(F.col("high") - F.col("low") + 1 - F.col("turns"), F.lit(0)).cast("long")
    illegal = F.col("inner") + F.size(F.filter(seams, lambda pair: ~pair.isin("su", "ua", "au")))
    return _left_joined(whole, numbered).select("conv_id", gaps.alias("gaps"), "blank", "duplicate", "truncated", illegal.cast("long").alias("illegal"),
                                                F.col("cost").cast("long").alias("cost"), F.array_join("s.audit", "").alias("audit"))


def _left_joined(left: DataFrame, right: DataFrame) -> DataFrame:
    renamed = right.withColumnRenamed("conv_id", "other_id")
    return left.join(renamed, left["conv_id"].eqNullSafe(renamed["other_id"]), "left").drop("other_id")
