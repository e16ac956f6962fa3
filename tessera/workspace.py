"""Where jobs put intermediate and output tables.

Every run writes below the folder that the cluster names in ``spark.checkpoint.dir``
(a shared file system on a cluster), or below the warehouse folder, which is shared as
well, when that setting is absent.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up on first use when it is unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = f"{spark.conf.get('spark.sql.warehouse.dir')}/tessera-checkpoints"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path for one run of job ``name`` under the checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/tessera-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Writes ``df`` once as Parquet and returns the table read back.

    Used where a job both writes its result and hands it on: the plan runs once,
    and the returned DataFrame has a short lineage that survives executor loss.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint for iterative jobs (written to the shared checkpoint folder)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def write_report(spark: SparkSession, path: str, rows: list[dict]) -> DataFrame:
    """Writes a small table of figures (metrics, parameters) as JSON lines and returns it."""
    report = spark.createDataFrame(rows)
    report.coalesce(1).write.mode("errorifexists").json(path)
    return report


class RoundKeeper:
    """Holds the working table of an iterative job between rounds.

    Each round's table is cached; every ``every`` rounds it is checkpointed reliably
    instead, which truncates the lineage, so plans stay small and a lost executor costs
    at most ``every`` rounds of recomputation. Call :meth:`keep` with the new table
    *after* an action has materialised it, so the previous round can be released.
    """

    def __init__(self, every: int = 10):
        self.every = every
        self.round = 0
        self._held: list[DataFrame] = []

    def start(self, df: DataFrame) -> DataFrame:
        """Prepares a new round's table (cached, or checkpointed every ``every`` rounds)."""
        self.round += 1
        if self.round % self.every == 0:
            return cut_lineage(df)
        return df.persist()

    def keep(self, df: DataFrame) -> DataFrame:
        """Releases the tables of earlier rounds once ``df`` is materialised."""
        for old in self._held:
            old.unpersist()
        self._held = [df]
        return df

    def release(self) -> None:
        for old in self._held:
            old.unpersist()
        self._held = []
