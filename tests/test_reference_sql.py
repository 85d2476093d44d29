"""Every job with reference SQL returns the same rows as its SQL, on regular and on odd tables.

The odd tables are a small copy with NULLs, repeated rows and repeated keys.
"""

import pytest

from riverwatch import jobs
from riverwatch.reference_sql import reference_sql
from tests.compare import compare
from tests.conftest import data_dir

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, name, scale):
    tables_dir = data_dir(scale)
    df = getattr(jobs, name)(spark, tables_dir)
    problems = compare(df, SQL[name], tables_dir)
    assert not problems, "\n".join(problems)
