"""Test that a refresh cleans up intermediate files as soon as they are no longer needed."""

from __future__ import annotations

from contextlib import ExitStack

from cotista.jobs import queries as jobs
from cotista.runtime import releasing_shuffles
from cotista.storage.store import Transaction

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def test_shuffle_cleanup_is_enabled_for_each_table_write(
    spark, lake, empty_dir, configure, monkeypatch
):
    configure({SHUFFLE_CLEANUP_CONF: "false"})
    conf_values = set()
    original_replace = Transaction.replace

    def spy_replace(*args):
        conf_values.add(spark.conf.get(SHUFFLE_CLEANUP_CONF))
        return original_replace(*args)

    monkeypatch.setattr(Transaction, "replace", spy_replace)
    jobs.ledger_only_refresh(spark, empty_dir, lake.path)
    assert (conf_values, spark.conf.get(SHUFFLE_CLEANUP_CONF)) == ({"true"}, "false")


def test_overlapping_jobs_restore_shuffle_cleanup_conf(spark, configure):
    configure({SHUFFLE_CLEANUP_CONF: "false"})
    with ExitStack() as first_job:
        first_job.enter_context(releasing_shuffles(spark))
        with releasing_shuffles(spark):
            first_job.close()
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"
