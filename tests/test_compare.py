"""Tests that the shared row comparison helper detects small differences."""

from decimal import Decimal

import pytest

from tests.compare import assert_same_rows

ROW = {"id": "a", "amount": Decimal("1.00"), "rate": 0.5}


def test_ignores_row_order_and_floating_point_error():
    other = ROW | {"id": None}
    assert_same_rows([ROW, other], [other, ROW | {"rate": 0.5 + 1e-12}])


@pytest.mark.parametrize(
    "rows",
    [
        [],
        [ROW, ROW],
        [ROW | {"amount": Decimal("1.01")}],
        [ROW | {"amount": 1.0}],
        [ROW | {"rate": 0.500001}],
        [ROW | {"rate": None}],
        [ROW | {"extra": 1}],
    ],
)
def test_detects_row_count_value_and_schema_mismatches(rows):
    with pytest.raises(AssertionError):
        assert_same_rows([ROW], rows)
