"""Test that job results are unchanged by repeated shuffle file loss, which simulates executor failure."""

import pytest

from tests.compare import assert_tables_equal, run_definition
from touchline.catalog import all_queries


@pytest.mark.parametrize("name", ["team_form", "ingest_match_results"])
def test_recovers_from_lost_shuffle_output(
    spark, settings, awkward_dir, vanishing_shuffles, name
):
    settings(
        {
            "spark.touchline.hotKeyRows": 3,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    assert_tables_equal(
        all_queries()[name](spark, awkward_dir), run_definition(name, awkward_dir)
    )
