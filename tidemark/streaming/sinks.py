"""Sinks: user row writers, database tables (append, upsert, exactly once) and a key-value hash.

Every sink here is safe to call again with the same micro-batch: appends and
inserts skip batches already published, upserts and hash writes overwrite
with totals instead of adding increments.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import DataFrame


class RowWriter:
    """User code that receives rows, with per-task hooks.

    The protocol is Spark's ``foreach`` writer protocol (``open``, ``process``,
    ``close``), so one class serves ``writeStream.foreach`` and the batch
    delivery below.
    """

    def open(self, partition_id: int, epoch_id: int) -> bool:
        return True

    def process(self, row: dict) -> None:
        raise NotImplementedError

    def close(self, error: BaseException | None) -> None:
        pass

    def summary(self) -> str:
        return ""


class CountingRowWriter(RowWriter):
    """Counts delivered rows and sums their ``money``; used to check delivery."""

    def open(self, partition_id: int, epoch_id: int) -> bool:
        self.rows = 0
        self.money = 0.0
        self.opened = (partition_id, epoch_id)
        return True

    def process(self, row: dict) -> None:
        self.rows += 1
        m = row.get("money")
        if m is not None and m == m:
            self.money += float(m)

    def summary(self) -> str:
        return json.dumps({"rows": self.rows, "money": round(self.money, 6)})


def deliver_rows(df: DataFrame, factory: Callable[[], RowWriter], epoch_id: int = 0) -> DataFrame:
    """Deliver every row of ``df`` to a writer made per task; returns one receipt row per task.

    Rows cross to Python in Arrow batches; the writer sees them one by one,
    as its protocol asks.
    """

    def run(batches):
        from pyspark import TaskContext

        pid = TaskContext.get().partitionId()
        writer = factory()
        n = 0
        error = None
        try:
            if writer.open(pid, epoch_id):
                for pdf in batches:
                    for rec in pdf.to_dict("records"):
                        writer.process(rec)
                        n += 1
        except BaseException as exc:
            error = exc
            raise
        finally:
            writer.close(error)
        yield pd.DataFrame({"task": [pid], "rows": [n], "summary": [writer.summary()]})

    from tidemark.session import ship_package

    ship_package(df.sparkSession)
    return df.mapInPandas(run, "task int, rows long, summary string")


def jdbc_options(url: str, table: str, driver: str | None = None, batch_size: int = 100) -> dict:
    opts = {"url": url, "dbtable": table, "batchsize": str(batch_size)}
    if driver:
        opts["driver"] = driver
    return opts


def _jdbc_connection(spark, url: str, driver: str | None):
    jvm = spark.sparkContext._jvm
    if driver:
        jvm.java.lang.Class.forName(driver)
    return jvm.java.sql.DriverManager.getConnection(url)


def jdbc_execute(spark, url: str, statements: Sequence[str], driver: str | None = None, ignore_errors: bool = False) -> None:
    """Run DDL or short statements on the database in one transaction (driver side, no data)."""
    conn = _jdbc_connection(spark, url, driver)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        for s in statements:
            try:
                st.execute(s)
            except Exception:
                if not ignore_errors:
                    raise
        conn.commit()
    finally:
        conn.close()


def jdbc_append(df: DataFrame, url: str, table: str, driver: str | None = None, batch_size: int = 100) -> None:
    """Append rows in batches (parallel, one connection per task)."""
    df.write.mode("append").format("jdbc").options(**jdbc_options(url, table, driver, batch_size)).save()


# Creates an empty copy of a table's columns and types; the standard form.  MySQL
# needs "CREATE TABLE {stage} LIKE {table}", PostgreSQL accepts "(LIKE {table})".
STAGE_DDL = "CREATE TABLE {stage} AS SELECT * FROM {table} WITH NO DATA"


def _stage(df: DataFrame, url: str, table: str, stage: str, driver: str | None, batch_size: int, stage_ddl: str) -> None:
    """Write ``df`` into a fresh stage table with exactly the target's column types (parallel inserts)."""
    spark = df.sparkSession
    jdbc_execute(spark, url, [f"DROP TABLE {stage}"], driver, ignore_errors=True)
    jdbc_execute(spark, url, [stage_ddl.format(stage=stage, table=table)], driver)
    df.write.mode("append").format("jdbc").options(**jdbc_options(url, stage, driver, batch_size)).save()


def jdbc_upsert(
    df: DataFrame, url: str, table: str, keys: Sequence[str], driver: str | None = None, batch_size: int = 1000,
    stage_ddl: str = STAGE_DDL,
) -> None:
    """Make ``table`` hold the latest value of each key in ``df``: stage in parallel, then one MERGE.

    The staged rows are written by the executors; only the MERGE statement
    runs from the driver, inside the database.  Replaying the same batch
    leaves the table unchanged (last write wins).
    """
    spark = df.sparkSession
    stage = f"{table}_STAGE"
    cols = df.columns
    _stage(df, url, table, stage, driver, batch_size, stage_ddl)
    on = " AND ".join(f"t.{_q(k)} = s.{_q(k)}" for k in keys)
    sets = ", ".join(f"{_q(c)} = s.{_q(c)}" for c in cols if c not in keys)
    ins_cols = ", ".join(_q(c) for c in cols)
    ins_vals = ", ".join(f"s.{_q(c)}" for c in cols)
    merge = (
        f"MERGE INTO {table} t USING {stage} s ON {on} "
        + (f"WHEN MATCHED THEN UPDATE SET {sets} " if sets else "")
        + f"WHEN NOT MATCHED THEN INSERT ({ins_cols}) VALUES ({ins_vals})"
    )
    jdbc_execute(spark, url, [merge, f"DROP TABLE {stage}"], driver)


def _q(name: str) -> str:
    return f'"{name.upper()}"'


def jdbc_exactly_once(
    df: DataFrame, url: str, table: str, query_id: str, batch_id: int, driver: str | None = None, batch_size: int = 1000,
    stage_ddl: str = STAGE_DDL,
) -> bool:
    """Publish one micro-batch exactly once: stage it, then move it and record the batch id in one transaction.

    A ledger table holds ``(query_id, batch_id)`` of published batches; a
    batch already in it is skipped, so restarts and replays insert nothing
    twice.  Returns True when the batch was published now.
    """
    spark = df.sparkSession
    ledger = f"{table}_LEDGER"
    stage = f"{table}_STAGE"
    if _batch_published(spark, url, ledger, query_id, batch_id, driver):
        return False
    _stage(df, url, table, stage, driver, batch_size, stage_ddl)
    cols = ", ".join(_q(c) for c in df.columns)
    jdbc_execute(
        spark, url,
        [
            f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {stage}",
            f"INSERT INTO {ledger} (QUERY_ID, BATCH_ID) VALUES ('{query_id}', {int(batch_id)})",
        ],
        driver,
    )
    jdbc_execute(spark, url, [f"DROP TABLE {stage}"], driver, ignore_errors=True)
    return True


def ensure_ledger(spark, url: str, table: str, driver: str | None = None) -> None:
    jdbc_execute(
        spark, url,
        [f"CREATE TABLE {table}_LEDGER (QUERY_ID VARCHAR(200) NOT NULL, BATCH_ID BIGINT NOT NULL, PRIMARY KEY (QUERY_ID, BATCH_ID))"],
        driver, ignore_errors=True,
    )


def _batch_published(spark, url: str, ledger: str, query_id: str, batch_id: int, driver: str | None) -> bool:
    conn = _jdbc_connection(spark, url, driver)
    try:
        st = conn.prepareStatement(f"SELECT COUNT(*) FROM {ledger} WHERE QUERY_ID = ? AND BATCH_ID = ?")
        st.setString(1, query_id)
        st.setLong(2, int(batch_id))
        rs = st.executeQuery()
        rs.next()
        return rs.getLong(1) > 0
    finally:
        conn.close()


class HashStore:
    """A key-value hash (name, field -> value) kept as files: the stand-in for a Redis-style store.

    ``hset_frame`` writes the latest value per field for one batch into its
    own folder, and ``read`` merges them, later batches winning.  Writing
    totals (not increments) makes a replayed batch harmless.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def hset_frame(self, df: DataFrame, name: str, field: str, value: str, batch_id: int) -> None:
        out = df.selectExpr(f"'{name}' AS hash", f"CAST({field} AS STRING) AS field", f"{value} AS value")
        out.write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={int(batch_id):012d}")

    def read(self, spark, name: str) -> DataFrame:
        from pyspark.sql import Window
        from pyspark.sql import functions as F

        raw = spark.read.parquet(f"{self.folder}/{name}")
        w = Window.partitionBy("field").orderBy(F.col("batch").desc())
        return raw.withColumn("_r", F.row_number().over(w)).where("_r = 1").select("field", "value")


class KeyedTable:
    """A table keeping the latest row per key, fed by update-mode micro-batches.

    Each micro-batch is written to its own folder (a replayed batch rewrites
    the same folder, so replays are harmless); ``read`` takes, per key, the
    row with the highest ``version`` (for changes that may arrive out of
    order, such as a log position), else the row of the latest batch.
    Readers shuffle by the key once.
    """

    def __init__(self, folder: str, keys: Sequence[str], version: Sequence[str] = ()):
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.version = list(version)

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.folder}/batch={int(batch_id):012d}")

    def read(self, spark) -> DataFrame:
        """The newest row per key: highest ``version`` columns if given, then the latest batch."""
        from pyspark.sql import Window
        from pyspark.sql import functions as F

        raw = spark.read.parquet(self.folder)
        newest = [F.col(c).desc() for c in self.version] + [F.col("batch").desc()]
        w = Window.partitionBy(*[F.col(k) for k in self.keys]).orderBy(*newest)
        return raw.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch")


class RankedTable:
    """Top-N per group kept current from update-mode aggregates.

    Each micro-batch's changed rows go into a ``KeyedTable``; then only the
    groups the batch touched are re-ranked from the table's latest rows, and
    each such group's whole ranking is written again for that batch.  Spark
    emits no retractions, so a group's newest ranking replaces the older one
    when read.
    """

    def __init__(self, folder: str, keys: Sequence[str], groups: Sequence[str], order, n: int, rank: str = "rnk"):
        self.values = KeyedTable(f"{folder.rstrip('/')}/values", keys)
        self.folder = f"{folder.rstrip('/')}/rankings"
        self.groups, self.order, self.n, self.rank = list(groups), list(order), n, rank

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        from tidemark.operators.topn import top_n

        spark = df.sparkSession
        df = df.persist()
        try:
            self.values.write_batch(df, batch_id)
            touched = df.select(*self.groups).distinct()
            current = self.values.read(spark).join(touched, self.groups, "left_semi")
            ranked = top_n(current, self.groups, self.order, self.n, self.rank)
            ranked.write.mode("overwrite").parquet(f"{self.folder}/batch={int(batch_id):012d}")
        finally:
            df.unpersist()

    def read(self, spark) -> DataFrame:
        from pyspark.sql import Window
        from pyspark.sql import functions as F

        raw = spark.read.parquet(self.folder)
        newest = F.max("batch").over(Window.partitionBy(*[F.col(g) for g in self.groups]))
        return raw.withColumn("_newest", newest).where(F.col("batch") == F.col("_newest")).drop("_newest", "batch")


def append_batch_folders(folder: str):
    """A ``foreachBatch`` writer appending each micro-batch as its own folder; a replayed batch replaces itself."""
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/batch={int(batch_id):012d}")

    return write
