"""Session settings that keep the memory of a task bounded."""

from __future__ import annotations

from tidemark.session import TASK_SIZES, apply_runtime_defaults
from tidemark.sources.tables import Sources


def test_tasks_get_bounded_parts_unless_the_session_says_otherwise(spark):
    session = spark.newSession()
    apply_runtime_defaults(session)
    assert {key: session.conf.get(key) for key in TASK_SIZES} == TASK_SIZES
    own = spark.newSession()
    own.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    apply_runtime_defaults(own)
    assert own.conf.get("spark.sql.files.maxPartitionBytes") == "32m"


def test_raw_tables_are_read_with_bounded_tasks(spark):
    session = spark.newSession()
    Sources(session, "unused")
    assert {key: session.conf.get(key) for key in TASK_SIZES} == TASK_SIZES
