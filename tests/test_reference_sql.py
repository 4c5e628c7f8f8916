"""Every job with reference SQL returns exactly the rows that SQL states."""

import pytest

from martlet.plans import reference_sql
from martlet.plans.registry import JOBS
from tests.helpers import assert_same_rows, duck, spark_rows

NAMES = reference_sql.available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, small_dir, odd_dir, name, which):
    folder = small_dir if which == "small" else odd_dir
    df = JOBS[name](spark, folder)
    expected = duck(folder).execute(reference_sql.reference_sql(name)).fetchall()
    assert df.columns == [c.lower() for c in df.columns]
    assert_same_rows(spark_rows(df), expected)
