"""Reading a keyed table merges only the periods that have changed."""

from tests.rows import session_settings, collect_tuples
from tests.shuffles import sum_shuffle_metric
from trackframe.sources.keyed_table import KeyedTable
from trackframe.sources.schemas import columns


def test_periods_written_once_are_read_without_shuffle(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), columns("id bigint, value int"), ["id"], "id div 100"
    )
    table.upsert(0, spark.range(500).selectExpr("id", "0 AS value"))
    table.upsert(1, spark.range(490, 700).selectExpr("id", "1 AS value"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert collect_tuples(table.read()) == [(i, int(i >= 490)) for i in range(700)]
        assert sum_shuffle_metric(table.read()) == 110
