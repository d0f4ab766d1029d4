"""Posts whose messages never reached the topic."""

from __future__ import annotations

from plateline.operators.submissions import repeated
from plateline.plans.submissions import republish_lost_submissions


def test_each_missing_message_is_repeated_as_often_as_it_is_missing(spark):
    lost = spark.createDataFrame([("a", 1), ("b", 7), ("c", 10), ("d", 21)], "value string, missing bigint")
    assert {tuple(r) for r in repeated(lost, at_once=10).groupBy("value").count().collect()} == {tuple(r) for r in lost.collect()}
