"""Loading payload lines into a keyed target: validation, idempotent batches, rejects and receipts.

A load submits batches of lines. A batch whose idempotency key was used before (in this load or an earlier
one) changes nothing and returns the first receipt. Valid lines of the other batches are upserted by key text,
a later line replacing the whole record; invalid lines are stored as rejects of their job. Batch order and
"later" are given by ordering columns, so all of it is a pure grouping (``max_by`` per key, ``min`` per
idempotency key): no batch-by-batch loop.

A load writes only the records that it changes. Reading the state merges these changes over the last compacted
state: held records of changed keys give way to the newest change. When the changes since then outgrow a share of
the compacted state, the load ends with a new compaction, so both reading and writing stay in proportion.

Target folder layout (one load = one version, published by a marker written last)::

    <target>/state/v=<load>/     the records that the load created or replaced
    <target>/rejects/v=<load>/   rejected lines of the jobs of this load
    <target>/ledger/v=<load>/    receipts of the load's batches, keyed by idempotency key
    <target>/_published/<load>/  commit marker
    <target>/compacted/          the whole state after some loads, each a published version of its own

A load stopped before its marker leaves nothing visible and is simply run again. So does a stopped compaction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import checkpoint_dir, new_run_dir
from tidemark.sources.snapshots import new_version_id, publish, published_versions, stored_bytes, version_path, write_version

#: The state is compacted when the changes since the last compaction take up more than this share of it.
COMPACT_SHARE = 0.25


def missing_fields(required: list[str]) -> Column:
    """Names of the required fields that are NULL or '' (white space alone is present), in order."""
    return F.filter(
        F.array(*[F.when(F.col(f).isNull() | (F.col(f).cast("string") == ""), F.lit(f)) for f in required]),
        lambda x: x.isNotNull())


def validate(lines: DataFrame, required: list[str]) -> DataFrame:
    """lines with ``missing`` (array) and ``valid``."""
    return lines.withColumn("missing", missing_fields(required)).withColumn("valid", F.size("missing") == 0)


def error_text(missing: Column) -> Column:
    """"missing ['A', 'B']": the missing fields as a Python list literal."""
    return F.concat(F.lit("missing ["), F.array_join(F.transform(missing, lambda x: F.concat(F.lit("'"), x, F.lit("'"))),
                                                     ", "), F.lit("]"))


def upsert_latest(rows: DataFrame, key: str, order: list[str], fields: list[str]) -> DataFrame:
    """One row per key: the fields of its greatest row by ``order`` (combined map-side, skew-safe)."""
    picked = rows.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(f) for f in fields]), F.struct(*[F.col(o) for o in order])).alias("__r"))
    return picked.select(F.col(key), *[F.col("__r")[f].alias(f) for f in fields if f != key])


class Target:
    """A keyed target state on shared storage (see module doc)."""

    def __init__(self, spark: SparkSession, path: str, key: str, required: list[str], fields: list[str]):
        self.spark, self.path, self.key = spark, path.rstrip("/"), key
        self.required, self.fields = required, fields

    def _parts(self, part: str, loads: list[str]) -> list[str]:
        return [version_path(f"{self.path}/{part}", load) for load in loads]

    def _layers(self, before: str | None = None) -> tuple[str, list[str]] | None:
        """The folder of the last compacted state and the loads since then, both older than the load `before`."""
        loads = [v for v in published_versions(self.spark, self.path) if before is None or v < before]
        if not loads:
            return None
        # A compaction is named after its last load, so it sorts behind that load and ahead of the next one.
        compacted = [v for v in published_versions(self.spark, f"{self.path}/compacted") if before is None or v < before]
        if compacted:
            return version_path(f"{self.path}/compacted", compacted[-1]), [v for v in loads if v > compacted[-1]]
        return version_path(f"{self.path}/state", loads[0]), loads[1:]

    def state(self, before: str | None = None) -> DataFrame | None:
        """The records held, one per key; with `before`, as they were when that load came."""
        layers = self._layers(before)
        if layers is None:
            return None
        held = self.spark.read.parquet(layers[0]).select(*self.fields)
        if not layers[1]:
            return held
        changes = self.spark.read.parquet(*self._parts("state", layers[1]))
        newest = upsert_latest(changes, self.key, ["load_id"], self.fields)
        return held.join(changes.select(self.key), self.key, "left_anti").select(*self.fields).unionByName(newest.select(*self.fields))

    def compact(self) -> None:
        """Write the whole state as one table, so that later reads need not merge the loads so far."""
        last = published_versions(self.spark, self.path)[-1]
        write_version(self.spark, f"{self.path}/compacted", self.state(), f"{last}-{new_version_id()}")

    def _compact_if_due(self) -> None:
        base, loads = self._layers()
        changed = sum(stored_bytes(self.spark, path) for path in self._parts("state", loads))
        if changed > COMPACT_SHARE * stored_bytes(self.spark, base):
            self.compact()

    def ledger(self) -> DataFrame | None:
        loads = published_versions(self.spark, self.path)
        return self.spark.read.parquet(*self._parts("ledger", loads)) if loads else None

    def written_by(self, idempotency_key: str) -> DataFrame | None:
        """The records as written by the load that took a batch under this key, with `created`: the key was new to the target.

        The answer stays the same after later loads. None when no load has taken such a batch.
        """
        ledger = self.ledger()
        found = None if ledger is None else ledger.where(F.col("idempotency_key") == idempotency_key).select("load_id").first()
        if found is None:
            return None
        written = self.spark.read.parquet(*self._parts("state", [found[0]])).select(*self.fields)
        before = self.state(found[0])
        if before is None:
            return written.withColumn("created", F.lit(True))
        return written.join(before.select(self.key, F.lit(False).alias("created")), self.key, "left").select(
            *self.fields, F.coalesce("created", F.lit(True)).alias("created"))

    def rejects(self) -> DataFrame | None:
        versions = published_versions(self.spark, self.path)
        if not versions:
            return None
        # Replays may bring further columns, so the schemas of all loads are merged.
        return self.spark.read.option("mergeSchema", True).parquet(*[f"{self.path}/rejects/v={v}" for v in versions])

    def state_with(self, lines: DataFrame, batch_order: str, line_order: list[str]) -> DataFrame:
        """The state as it would be after submitting ``lines``. Nothing is written and no idempotency key is used up."""
        trial = Target(self.spark, new_run_dir(self.spark, "trial-load"), self.key, self.required, self.fields)
        used = self.ledger()
        new = lines if used is None else lines.join(used.select("idempotency_key"), "idempotency_key", "left_anti").select(lines.columns)
        trial.submit(new, batch_order, line_order)
        held, added = self.state(), trial.state()
        return added if held is None else held.join(added.select(self.key), self.key, "left_anti").unionByName(added)

    def submit(self, lines: DataFrame, batch_order: str, line_order: list[str]) -> DataFrame:
        """Submit the batches in ``lines`` (ordered by ``batch_order``; lines within a batch by
        ``line_order``) and return one receipt per batch:
        (batch, idempotency_key, job_id, file_id, accepted, rejected, replayed)."""
        spark = self.spark
        v = new_version_id()
        prior_ledger = self.ledger()
        # Computed once: state, rejects and receipts are all derived from the checked lines.
        checkpoint_dir(spark)
        checked = validate(lines, self.required).checkpoint()
        batches = checked.groupBy(batch_order, "idempotency_key").agg(
            F.count_if(F.col("valid")).alias("accepted"), F.count_if(~F.col("valid")).alias("rejected"))
        first = batches.groupBy("idempotency_key").agg(F.min(batch_order).alias("__first"))
        new_keys = first
        if prior_ledger is not None:
            new_keys = first.join(prior_ledger.select("idempotency_key"), "idempotency_key", "left_anti")
        effective = new_keys.select("idempotency_key", F.col("__first").alias(batch_order))
        eff_lines = checked.join(effective, ["idempotency_key", batch_order], "left_semi")
        job = F.concat(F.lit("job-"), F.col("idempotency_key"))
        new_receipts = batches.join(effective, ["idempotency_key", batch_order], "left_semi").select(
            "idempotency_key", job.alias("job_id"), F.concat(F.lit("file-"), F.col("idempotency_key")).alias("file_id"),
            "accepted", "rejected", F.col(batch_order).cast("string").alias("first_batch"), F.lit(v).alias("load_id"))

        order_names = [f"__o{i}" for i in range(len(line_order))]
        upserts = eff_lines.where(F.col("valid")).select(
            *self.fields, F.col(batch_order).alias("__b"),
            *[F.col(c).alias(o) for c, o in zip(line_order, order_names)])
        latest_new = upsert_latest(upserts, self.key, ["__b", *order_names], self.fields)
        rejects = eff_lines.where(~F.col("valid")).select(
            job.alias("job_id"), *[c for c in lines.columns if c != "idempotency_key"], "missing",
            error_text(F.col("missing")).alias("error"))

        latest_new.withColumn("load_id", F.lit(v)).write.mode("errorifexists").parquet(f"{self.path}/state/v={v}")
        rejects.write.mode("errorifexists").parquet(f"{self.path}/rejects/v={v}")
        new_receipts.write.mode("errorifexists").parquet(f"{self.path}/ledger/v={v}")
        publish(spark, self.path, v)
        self._compact_if_due()

        stored = self.ledger().select(
            "idempotency_key", "job_id", "file_id", F.col("accepted").alias("r_accepted"),
            F.col("rejected").alias("r_rejected"))
        firsts = effective.select("idempotency_key", batch_order, F.lit(True).alias("__effective"))
        return (batches.select(batch_order, "idempotency_key")
                .join(firsts, ["idempotency_key", batch_order], "left")
                .join(stored, "idempotency_key", "left")
                .select(batch_order, "idempotency_key", "job_id", "file_id",
                        F.col("r_accepted").alias("accepted"), F.col("r_rejected").alias("rejected"),
                        F.col("__effective").isNull().alias("replayed")))
