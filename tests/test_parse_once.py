"""Plans parse each text in one place, and export jobs take only lines that are one JSON object."""

from __future__ import annotations

import os
import re

import pytest

from tidemark.plans import inventory
from tidemark.session import configure

GOOD = '{"_index": "i", "_id": "1", "_source": {"id": "7", "warehouseName": "W"}}'


@pytest.mark.parametrize("job", [inventory.quarantine_bad_messages, inventory.company_first_message, inventory.stock_by_customer,
                                 inventory.extract_dump_fields])
def test_no_filter_parses_json(spark, data_root, job):
    plan = job(spark, os.path.join(data_root, "sf0.001"))._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "parsejson" in plan
    assert not [line for line in plan.splitlines() if re.match(r"[\s:+|-]*filter", line) and "parsejson" in line]


def test_lines_with_more_than_one_object_are_no_hits(spark):
    configure(spark)
    lines = [GOOD, GOOD + " x", GOOD + GOOD, "[" + GOOD + "]", GOOD[:-1], "", None]
    dump = spark.createDataFrame(list(enumerate(lines)), "row_no long, line string")
    assert [r.source_id for r in inventory.dump_fields(dump).collect()] == ["7"]
    assert [(r.index_name, r.doc_id, r.field_count) for r in inventory.search_documents(dump).collect()] == [("i", "7", 2)]
