"""Reports kept by adding crawl files: equal to one computation over all files, in any order."""

from __future__ import annotations

import pytest

from innflow.plans import running
from innflow.plans import warehouse as wh
from innflow.sources.tables import read_table


def test_file_names_with_special_characters_and_without_offers(spark, sf001):
    lake = wh.Lakehouse.fresh(spark, "running-names")
    lake.create_if_absent([running.ROOMS.table])
    nothing = read_table(spark, sf001, "crawl_pages").limit(0)
    for name in ("/a b/c=d%20'e'.json", "/back\\slash/ü.json"):
        assert running.add_file(lake, running.ROOMS, name, nothing)
        assert not running.add_file(lake, running.ROOMS, name, nothing)
    assert running.current_report(lake, running.ROOMS).count() == 0
