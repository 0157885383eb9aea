"""Shards of equal row counts that keep linked documents together, by balanced label propagation.

Documents with equal texts are linked. Every linked document moves towards the shard that holds most of its neighbours,
as far as that shard has room; those turned away move again, among the shards that are still open. Documents without
links then fill the shards, so that row counts differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

#: Rows that are numbered in one task.
BIN = 20_000


def numbered(rows: DataFrame, part: str) -> DataFrame:
    """rows with `number`, gapless from 0 within each part, in the order of the column `bin`.

    Only the rows of one bin are sorted together; what lies before a bin comes from the sizes of the bins.
    """
    sizes = rows.groupBy(part, "bin").agg(F.count(F.lit(1)).alias("n"))
    before = sizes.select(part, "bin", (F.sum("n").over(Window.partitionBy(part).orderBy("bin")) - F.col("n")).alias("before"))
    place = F.row_number().over(Window.partitionBy(part, "bin").orderBy("doc"))
    return rows.withColumn("place", place).join(before, [part, "bin"]).withColumn(
        "number", F.col("before") + F.col("place") - 1).drop("place", "before", "bin")


def _chosen(number: Column, room: list[int]) -> tuple[Column, Column]:
    """The shard that a number falls into when shards are filled one after another, and how many numbers lie before."""
    shard, start, total = F.lit(None).cast("int"), F.lit(0).cast("long"), sum(room)
    for i in range(len(room) - 1, -1, -1):
        total -= room[i]
        here = (number >= total) & (number < total + room[i])
        shard, start = F.when(here, i).otherwise(shard), F.when(here, total).otherwise(start)
    return shard, start


def balanced_shards(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of docs: the id, size, text_crc32, shard (from 0) and slot, gapless from 0 within the shard.

    size is the text's UTF-8 bytes plus 8. Null texts count as empty and are linked with empty ones. A group of equal texts
    that finds no shard with room for all of it fills up one after another. Rows with null or repeated ids are placed
    like others; an empty table gives no rows. Other columns of docs are ignored.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = stored(docs.select(F.col(id_col).cast("long").alias("doc"), (F.octet_length(text) + 8).cast("long").alias("size"),
                              F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.md5(text.cast("binary"))).alias("text")), "rows")
    total = rows.count()
    room = [total // shards + (i < total % shards) for i in range(shards)]
    filled = [0] * shards
    bins = total // BIN + 1
    groups = stored(rows.groupBy("text").agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"), "groups")
    given = ["doc", "size", "text_crc32", "shard", "slot"]
    alone = rows.join(groups, "text", "left_anti").withColumn("bin", F.pmod(F.xxhash64("text"), F.lit(bins))).withColumn("all", F.lit(0))
    moving = stored(rows.join(groups, "text").withColumn("shard", F.pmod(F.xxhash64("doc", "text"), F.lit(shards)).cast("int")), "linked")
    placed = []
    while not moving.isEmpty():
        space = F.array(*map(F.lit, room))
        neighbours = moving.groupBy("text", "shard").agg(F.count(F.lit(1)).alias("n"))
        # Shards without room count for nothing; a group with no other neighbours takes the roomiest.
        roomiest = room.index(max(room))
        wish = neighbours.groupBy("text").agg(F.max(F.when(space[F.col("shard")] > 0, F.struct("n", F.xxhash64("text", "shard").alias("draw"), "shard"))).alias("best")
                                              ).select("text", F.coalesce("best.shard", F.lit(roomiest)).alias("to"))
        spread = F.pmod(F.xxhash64("doc"), F.ceil(F.col("copies") / BIN))
        ranked = numbered(moving.join(wish, "text").withColumn("bin", F.struct(F.pmod(F.xxhash64("text"), F.lit(bins)).alias("a"), spread.alias("b"))), "to")
        ranked = stored(ranked.withColumn("stays", F.col("number") < space[F.col("to")]), "moved")
        stay = ranked.where("stays")
        placed.append(stay.select("doc", "size", "text_crc32", F.col("to").alias("shard"), (F.array(*map(F.lit, filled))[F.col("to")] + F.col("number")).cast("long").alias("slot")))
        for r in stay.groupBy("to").count().collect():
            room[r.to] -= r["count"]
            filled[r.to] += r["count"]
        moving = ranked.where("not stays").drop("to", "number", "stays")
    shard, start = _chosen(F.col("number"), room)
    rest = numbered(alone, "all").select("doc", "size", "text_crc32", shard.alias("shard"), "number", start.alias("start"))
    out = rest.withColumn("slot", (F.array(*map(F.lit, filled))[F.col("shard")] + F.col("number") - F.col("start")).cast("long")).select(*given)
    for more in placed:
        out = out.unionByName(more)
    return out.withColumnRenamed("doc", id_col)
