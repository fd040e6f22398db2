import json
import os
from barlake.schemas import BRONZE
from barlake.sources.topic import offset_specs
from tests.fixtures import bronze_rows


def test_offset_specs_cover_the_range_of_each_partition():
    start, end = offset_specs("quote_ticks", [0, 3], 10, 39)
    assert json.loads(start) == {"quote_ticks": {"0": 10, "3": 10}}
    assert json.loads(end) == {"quote_ticks": {"0": 40, "3": 40}}
