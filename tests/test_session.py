"""Tests for the Spark session helpers."""

import pytest

from wikisift.session import run_concurrently, unless_set


def test_unless_set_respects_user_config_and_reverts_on_error(spark):
    user_set_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.minPartitionNum"
    with pytest.raises(ZeroDivisionError), unless_set(
        spark, {user_set_key: "77", unset_key: "5"}
    ):
        assert (spark.conf.get(user_set_key), spark.conf.get(unset_key)) == ("8", "5")
        raise ZeroDivisionError
    assert spark.conf.get(unset_key, None) is None


def test_run_concurrently_preserves_result_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(Exception, match="broken step"):
        run_concurrently(
            spark,
            spark.range(3).count,
            spark.sql("SELECT raise_error('broken step')").collect,
        )
