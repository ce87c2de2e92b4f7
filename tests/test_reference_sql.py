"""Every analysis with reference SQL returns the rows the SQL states, on two table sets: a
regular scale and the small copy with nulls, repeated rows and repeated keys."""

import pytest

from emporium.plans import reference_sql, reference_sql_names
from emporium.plans.catalog import ANALYSES
from tests.compare import duck, same_rows

NAMES = reference_sql_names()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, folder, name):
    got = ANALYSES[name](spark, folder).collect()
    want = duck(folder).sql(reference_sql(name)).fetchall()
    ok, why = same_rows(got, want)
    assert ok, f"{name}: {why}"
