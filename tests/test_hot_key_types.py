"""Test that hot keys are matched exactly across data types."""

from __future__ import annotations

import pytest

from crewledger.operators.skew import HotKeys
from crewledger.storage.files import SharedPath

# Pairs of a hot key and a rare key that lossy serialization could conflate.
NEAR_EQUAL_KEY_PAIRS = [
    ("9007199254740993L", "9007199254740992L"),
    ("CAST(NULL AS STRING)", "''"),
    ("''", "CAST(NULL AS STRING)"),
    (r"""'"é\\\n '""", r"""'"é\\\n'"""),
    ("X'00FF'", "X'00FE'"),
    ("123456789012345.6789BD", "123456789012345.6788BD"),
    ("DATE'0001-01-01'", "DATE'0001-01-03'"),
    ("TIMESTAMP_NTZ'2024-03-31 02:30:00.000001'", "TIMESTAMP_NTZ'2024-03-31 02:30:00'"),
    ("TIMESTAMP'1800-01-01 00:00:00.000001'", "TIMESTAMP'1800-01-01 00:00:00'"),
]


@pytest.mark.parametrize(("heavy", "rare"), NEAR_EQUAL_KEY_PAIRS)
def test_persisted_hot_key_is_distinguished_from_near_equal_key(
    at_scale, output, heavy, rare
):
    df = at_scale.range(100).selectExpr(f"IF(id > 0, {heavy}, {rare}) AS key")
    hot_keys = HotKeys(df, "key").pinned(SharedPath(at_scale, output), "hot.json")
    assert [split_df.count() for split_df in hot_keys.split(df, "key")] == [99, 1]
