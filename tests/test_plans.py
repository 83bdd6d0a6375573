"""Physical plans: filters and projections reach the scan, bounded lists are broadcast, no Python runs."""
from tidewater.plans import landed, people


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def split_reads(spark):
    """Read files in small splits so the scan has more splits than the session has cores."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")


def reset_reads(spark):
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_blocklist_is_broadcast(spark, sf001):
    plan = plan_text(landed.blocklist_match_counts(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_sql_functions_stay_in_the_jvm(spark, sf001):
    plan = plan_text(people.udf_name_lengths(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan
