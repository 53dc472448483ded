"""Every corpus job gives the same rows when finished work is lost and has to be done again."""

import pytest

from tests.support import losing_shuffle_output, shared_data_dir
from tierhouse.llm import jobs
from tierhouse.runtime import settings

# These only scan their table, so they have no shuffle output to lose.
SCAN_ONLY_JOBS = (jobs.licence_report, jobs.sampled_segmentations)
SHUFFLE_JOBS = [job for job in jobs.JOBS if job not in SCAN_ONLY_JOBS]


@pytest.mark.parametrize("job", SHUFFLE_JOBS, ids=lambda job: job.__name__)
def test_a_job_survives_the_loss_of_its_shuffle_output(spark, job):
    def rows():
        return sorted(job(spark, shared_data_dir("sf0.001")).collect(), key=str)

    # With more tasks than cores, some read the first output of a shuffle and others the second.
    in_waves = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism + 3),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    undisturbed = rows()
    with settings(spark, in_waves), losing_shuffle_output(spark) as redone:
        assert rows() == undisturbed
    assert redone
