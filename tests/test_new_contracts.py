"""New contracts are judged once, however the transactions arrive and whatever fails midway."""

from __future__ import annotations

import pytest
from chainrisk.plans import discovery as batch


def _check(found, expected):
    rows = found.collect()
    assert len(rows) == len(expected) > 0
    for row in rows:
        deployers, verdict = expected[row.address]
        assert row.deployer in deployers and row.verdict == verdict


def test_a_second_publication_returns_its_own_messages(spark, odd, scratch):
    counts = [batch.discover_new_contracts(spark, odd, scratch).count() for _ in range(2)]
    assert counts[0] == counts[1] > 0
    assert spark.read.text(scratch).count() == sum(counts)
