"""Every job that has reference SQL returns exactly the SQL's rows on the small tables."""

import pytest

from bankwatch.plans import jobs
from bankwatch.plans.sql import load, load_all
from tests.reference_compare import compare

NAMES = sorted(load_all())


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, small_tables, name):
    df = getattr(jobs, name)(spark, small_tables)
    cols, only_spark, only_sql = compare(df, small_tables, load(name))
    assert list(df.columns) == cols
    assert not only_spark and not only_sql, (list(only_spark.items())[:3], list(only_sql.items())[:3])
