from pyspark.sql import functions as F

from tessera.workspace import RoundKeeper, checkpoint_root, materialize, run_dir, write_report


def test_run_folders_are_new_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(root.rstrip("/")) and "/tessera-runs/job-" in a


def test_materialize_writes_once_and_reads_back(spark):
    path = run_dir(spark, "materialize")
    df = materialize(spark.range(10).withColumn("x", F.col("id") * 2), path)
    assert df.count() == 10 and df.agg(F.sum("x")).first()[0] == 90
    report = write_report(spark, run_dir(spark, "report"), [{"rmse": 1.5, "steps": 3}])
    assert report.count() == 1


def test_round_keeper_checkpoints_every_few_rounds(spark):
    keeper = RoundKeeper(every=2)
    cur = spark.range(5).withColumn("v", F.lit(0))
    for _ in range(5):
        nxt = keeper.start(cur.withColumn("v", F.col("v") + 1))
        nxt.count()
        cur = keeper.keep(nxt)
    assert cur.agg(F.sum("v")).first()[0] == 25
    keeper.release()
