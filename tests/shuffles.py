"""Test helper for measuring a DataFrame's shuffle volume."""

from pyspark.sql import DataFrame

from tests.rows import session_settings


def sum_shuffle_metric(df: DataFrame, metric: str = "shuffleRecordsWritten") -> int:
    """Execute a DataFrame and sum a metric (records written by default) over its shuffle exchanges."""

    def sum_subtree(node) -> int:
        node_value = (
            node.metrics().apply(metric).value() if node.nodeName() == "Exchange" else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    with session_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        replanned_df = df.select("*")
        replanned_df.collect()
        return sum_subtree(replanned_df._jdf.queryExecution().executedPlan())
