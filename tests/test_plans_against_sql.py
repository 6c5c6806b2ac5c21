"""Check each plan that has a SQL equivalent against it on clean, dirty and empty input."""

from __future__ import annotations

from functools import partial

import pytest

from tallyhouse.plans import discover_plans
from tallyhouse.plans.cross_checks import load_cross_check_sql, list_cross_checked_plans
from tests.support import SAMPLE_WEBHOOK_SECRET, assert_matches_sql

ARGUMENTS = {"webhook_verification": {"secret": SAMPLE_WEBHOOK_SECRET}}


@pytest.mark.parametrize("name", list_cross_checked_plans())
def test_plan_matches_cross_check_sql(spark, on_every_input, name):
    plan = partial(discover_plans()[name], **ARGUMENTS.get(name, {}))
    statement = load_cross_check_sql(name)
    on_every_input(
        lambda input_dir: assert_matches_sql(
            plan(spark, input_dir), input_dir, statement
        )
    )
