"""Test jobs against hand-calculated results to catch logic errors shared with their reference SQL."""

import pytest

from clickloom import recipes
from clickloom.jobs import get_all_jobs, get_package_jobs
from tests import recipe_examples, worked_examples
from tests.support import assert_same_rows, collect_sorted_rows

JOBS = get_all_jobs()
EXAMPLES = vars(worked_examples) | vars(recipe_examples)


@pytest.mark.parametrize("name", [name for name in EXAMPLES if name in JOBS])
def test_job_output_matches_hand_calculated_rows(spark, shop, name):
    tables, expected = EXAMPLES[name]()
    assert_same_rows(collect_sorted_rows(JOBS[name](spark, shop(**tables))), expected)


def test_every_recipe_has_an_example():
    assert get_package_jobs(recipes).keys() <= EXAMPLES.keys()
