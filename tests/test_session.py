"""The shared work folder comes from the session's checkpoint setting."""

from snaplake import session


def test_work_dirs_live_under_the_checkpoint_setting(spark):
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir")
    assert session.shared_root(spark) == root.rstrip("/")
    a, b = session.new_work_dir(spark, "job"), session.new_work_dir(spark, "job")
    assert a != b and a.startswith(f"{root.rstrip('/')}/snaplake/job-")
