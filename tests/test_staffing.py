from datetime import date

import pytest

from calltally.sources.schemas import EMPLOYEE_CALLS, EMPLOYEE_UPDATES
from calltally.staffing.history import compute_monthly_flows, build_department_history
from tests.support import assert_rows_equal, at, create_df


@pytest.fixture
def career(spread_out):
    """Return the initial snapshot and updates for two employees.

    Employee 1 has a counts-only update and an immediately reverted transfer, then transfers, leaves and is rehired.
    Employee 2 has no updates.
    """
    states = [
        ("01-10", "IT"),
        ("02-10", "HR"),
        ("02-10", "IT"),
        ("03-10", "HR"),
        ("04-10", None),
        ("05-10", "HR"),
    ]
    updates = [
        (n, 1, area, None, None, area is None, at(f"2025-{day}"))
        for n, (day, area) in enumerate(states)
    ]
    calls = [(1, "IT", "2", "1"), (2, "IT", "2", "1"), (2, "IT", "2", "1")]
    return create_df(spread_out, calls, EMPLOYEE_CALLS), create_df(
        spread_out, updates[::-1] * 2, EMPLOYEE_UPDATES
    )


def test_only_net_department_changes_close_a_history_interval(career):
    march, april, may = (at(f"2025-0{month}-10") for month in (3, 4, 5))
    expected = [
        (1, "IT", None, march),
        (1, "HR", march, april),
        (1, "HR", may, None),
        (2, "IT", None, None),
    ]
    assert_rows_equal(build_department_history(*career), expected)


def test_headcount_starts_from_initial_snapshot_and_carries_forward_through_unchanged_months(
    career,
):
    january, february, march, april, may = (
        date(2025, month, 1) for month in range(1, 6)
    )
    assert_rows_equal(
        compute_monthly_flows(*career),
        [
            *(("IT", month, 0, 0, 0, 0, 2) for month in (january, february)),
            ("IT", march, 0, 0, 1, 0, 1),
            *(("IT", month, 0, 0, 0, 0, 1) for month in (april, may)),
            *(("HR", month, 0, 0, 0, 0, 0) for month in (january, february)),
            ("HR", march, 0, 1, 0, 0, 1),
            ("HR", april, 0, 0, 0, 1, 0),
            ("HR", may, 1, 0, 0, 0, 1),
        ],
    )
