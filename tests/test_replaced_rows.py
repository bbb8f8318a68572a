"""Replacing rows in a keyed table shuffles each key only once."""

from unittest import mock

from tests.rows import collect_tuples
from tests.shuffles import sum_shuffle_metric
from trackframe.sources.keyed_table import KeyedTable
from trackframe.sources.schemas import columns


def test_replace_diffs_rows_without_duplicating_keys_in_shuffle(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), columns("value int, key string"), ["key"])
    key_expr = "repeat(id, 1000) AS key"
    table.upsert(0, spark.range(4).selectExpr(key_expr, "int(NULL) AS value"))
    with mock.patch.object(table, "_commit", side_effect=table._commit) as commit_spy:
        table.replace(
            1,
            table.read(),
            spark.range(1, 5).selectExpr(key_expr, "if(id = 2, 7, NULL) AS value"),
        )
    changes = table.changes(after=0).selectExpr(
        "left(key, 1) AS key", "value", "_deleted"
    )
    assert collect_tuples(changes) == [
        ("0", None, True),
        ("2", 7, False),
        ("4", None, False),
    ]
    assert sum_shuffle_metric(commit_spy.call_args.args[1], "dataSize") < 8 * 1500
