from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tests.settings import spark_settings


def count_shuffled_rows(spark: SparkSession, build_df: Callable[[], DataFrame]) -> int:
    """Count the rows shuffled while building and executing a DataFrame, with automatic broadcast joins disabled."""
    return sum(
        stage.shuffleWriteRecords() for stage in _collect_stage_metrics(spark, build_df)
    )


def count_rows_read(spark: SparkSession, build_df: Callable[[], DataFrame]) -> int:
    """Count the rows read from inputs and stored tables, with automatic broadcast joins disabled."""
    return sum(
        stage.inputRecords() for stage in _collect_stage_metrics(spark, build_df)
    )


def _collect_stage_metrics(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> list:
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        build_df().write.format("noop").mode("overwrite").save()
    jvm_context.listenerBus().waitUntilEmpty(30_000)
    job_ids = range(first_job_id, jvm_context.dagScheduler().numTotalJobs())
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        jvm_context.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]
