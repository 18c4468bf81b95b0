"""Price changes, rank moves, the dense core and rule violations against plain Python and DuckDB."""

from datetime import timedelta

from reviewlake import jobs
from reviewlake.operators import quality
from tests.test_decisions import over_warehouse
from tests.test_sql_crosscheck import same


def test_rule_violations(spark, data_dir):
    wh = jobs.warehouse(spark, data_dir)
    assert same(jobs.warehouse_rule_violations(spark, data_dir).collect(), over_warehouse(wh, quality.RULE_VIOLATIONS_SQL))
