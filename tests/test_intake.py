"""The order topic lands whole: once, in one read, however late and in whatever cuts it comes."""

from __future__ import annotations

import os
import tempfile
from sluice.streaming import intake

from helpers import topic


def _rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_a_replayed_batch_is_not_taken_for_copies(spark):
    seen = os.path.join(tempfile.mkdtemp(prefix="intake-"), "seen")
    batch = topic(spark, ["{}"] * 5)
    found = [intake._first_deliveries(batch, number, seen).count() for number in (0, 0, 1)]
    assert found == [5, 5, 0]
    assert intake._first_deliveries(batch.limit(0), 2, seen).count() == 0
