"""Every query with reference SQL returns the same rows as that SQL."""

import pytest

from jobgov import runners
from jobgov.plans.sql import available, reference_sql
from tests.compare import assert_same_rows, duck_rows, spark_rows

NAMES = available()


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, data_root, name, which):
    base = f"{data_root}/{which}"
    got = spark_rows(getattr(runners, name)(spark, base))
    want = duck_rows(reference_sql(name), base)
    assert_same_rows(got, want)
