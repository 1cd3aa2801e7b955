"""Directory, profile and current-mart jobs against their reference SQL."""

import pytest

from shipment_analytics.plans import current_marts, profiling, registrants
from tests.oracle import assert_same, duck

CASES = [
    (registrants.registrant_directory, registrants.REGISTRANT_DIRECTORY_SQL),
    (registrants.distributor_switches, registrants.DISTRIBUTOR_SWITCHES_SQL),
    (registrants.successor_registrations, registrants.SUCCESSOR_REGISTRATIONS_SQL),
    (profiling.warehouse_profile, profiling.WAREHOUSE_PROFILE_SQL),
    (profiling.compare_layouts, profiling.COMPARE_LAYOUTS_SQL),
    (current_marts.join_marts, current_marts.JOIN_MARTS_SQL),
    (current_marts.reconcile_marts, current_marts.RECONCILE_MARTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    assert_same(job(spark, data_dir), duck(data_dir), sql)
