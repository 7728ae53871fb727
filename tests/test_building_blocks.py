"""Each building block of the mart against its reference SQL, on sf0.01."""

from __future__ import annotations

import pytest

from compare import assert_matches_sql, duck_over
from starmart.plans import building_blocks

NAMES = sorted(building_blocks.BUILDING_BLOCK_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_building_block_matches_reference_sql(spark, sf01, name):
    df = getattr(building_blocks, name)(spark, sf01)
    assert_matches_sql(df, duck_over(sf01), building_blocks.BUILDING_BLOCK_SQL[name])
