import pytest

from quadrat.plans import panels as P
from tests.oracle import assert_matches


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_site_year_panel(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_matches(P.site_year_panel(spark, data), data, P.SITE_YEAR_PANEL_SQL)


@pytest.mark.parametrize("folder", ["sf_mid", "odd_dir"])
def test_field_data_audit(spark, folder, request):
    data = request.getfixturevalue(folder)
    assert_matches(P.field_data_audit(spark, data), data, P.FIELD_DATA_AUDIT_SQL)
