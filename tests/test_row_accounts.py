"""Tests for counting raw rating rows by outcome with bounded task size."""

from reelrank.operators.ratings import count_rows_by_outcome
from reelrank.session import overridden
from tests.support import collect_sorted_rows


def test_task_count_scales_with_row_count(spark):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()
    num_tasks = 3 * sc.defaultParallelism
    raw_df = spark.range(0, 100 * num_tasks, numPartitions=2).selectExpr(
        "id div 4 AS user_id", "1L AS movie_id", "3D AS rating", "id % 2 AS rated_at"
    )
    previous_job_ids = set(tracker.getJobIdsForGroup())
    with overridden(spark, {"spark.reelrank.aggregate_rows": 100}):
        outcome_counts = collect_sorted_rows(count_rows_by_outcome({"raw": raw_df}))
    assert outcome_counts == [
        ("raw", "kept", 25 * num_tasks, 0.25),
        ("raw", "repeat", 50 * num_tasks, 0.5),
        ("raw", "superseded", 25 * num_tasks, 0.25),
    ]
    jobs = map(tracker.getJobInfo, set(tracker.getJobIdsForGroup()) - previous_job_ids)
    stages = [
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    ]
    assert max(stage.numTasks for stage in stages if stage) == num_tasks
