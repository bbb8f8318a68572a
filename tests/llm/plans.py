"""Inspect the shuffles in an executed query plan."""

from pyspark.sql import DataFrame


def get_shuffle_columns(collected_df: DataFrame, holding: str = "") -> list[list[str]]:
    """Return the column names of each shuffle in an already collected DataFrame. Reused exchanges count once.

    If ``holding`` is set, include only shuffles whose schema contains that type or column name.
    """
    stack = [collected_df._jdf.queryExecution().executedPlan().executedPlan()]
    shuffles = {}
    while stack:
        node = stack.pop()
        if node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        elif node.nodeName() == "ReusedExchange":
            stack.append(node.child())
        elif node.nodeName() == "Exchange" and holding in node.schema().catalogString():
            shuffles[node.id()] = list(node.schema().fieldNames())
        stack.extend(node.children().apply(i) for i in range(node.children().size()))
    return list(shuffles.values())
