"""What the snapshot audit reads."""

from __future__ import annotations

import re

from dwelling.plans.cleaning import snapshot_audit
from dwelling.sources.tables import read_table


def test_audit_reads_no_texts_that_validation_does_not_need(spark, sf_tiny):
    plan = snapshot_audit(read_table(spark, sf_tiny, "snapshot_rows"))._jdf.queryExecution().executedPlan().toString()
    read = re.findall(r"ReadSchema: struct<(.*)", plan)
    assert read and not any(re.search(r"\b(title|link|community|tax)\b", columns) for columns in read)
