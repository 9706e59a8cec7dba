"""Where jobs put their output: the session's settings decide."""

from __future__ import annotations

from tallyframe.sources.workspace import WORK_DIR_SETTING, fresh_dir, work_dir


def test_setting_wins_then_checkpoint_folder(spark, scratch_dir):
    checkpoint = spark.sparkContext.getCheckpointDir()
    assert checkpoint
    assert work_dir(spark) == checkpoint.rstrip("/")
    spark.conf.set(WORK_DIR_SETTING, f"{scratch_dir}/work/")
    try:
        assert work_dir(spark) == f"{scratch_dir}/work"
        a, b = fresh_dir(spark, "job"), fresh_dir(spark, "job")
        assert a != b and a.startswith(f"{scratch_dir}/work/tallyframe/job-")
    finally:
        spark.conf.unset(WORK_DIR_SETTING)
    assert work_dir(spark) == checkpoint.rstrip("/")
