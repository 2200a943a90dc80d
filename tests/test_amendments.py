"""Corrections booked from amended orders, on orders made up for the test."""

from tests.fixtures import feed, item
from tillroll.operators.amendments import order_amendments

A, B, NONE = item("A", 2, 10), item("B", 1, 5), item(None, 3, 1)


def changes(spark, *deliveries):
    rows = [(order, "S1", "2026-01-01T10:00:00", items, batch, "f") for order, batch, items in deliveries]
    return sorted(map(tuple, order_amendments(feed(spark, rows)).collect()), key=str)


def test_first_and_last_delivery_are_compared(spark):
    got = changes(spark, ("o", 1, [A, B]), ("o", 2, [B]), ("o", 3, [item("A", 3, 10), NONE]), ("o", 3, [item("A", 3, 10), NONE]))
    assert got == [("o", "A", 2, 3, 20, 30), ("o", "B", 1, 0, 5, 0), ("o", None, 0, 3, 0, 3)]


def test_copies_and_moved_lines_change_nothing(spark):
    assert changes(spark, ("o", 1, [A, B]), ("o", 1, [A, B]), ("o", 2, [B, A]), ("p", 1, [A]), ("p", 2, [A]), ("q", 5, None)) == []


def test_unclear_orders_are_left_out(spark):
    assert changes(spark, ("o", 1, [A]), ("o", 1, [B]), ("o", 2, [B]), ("p", 1, [A]), ("p", 2, [A]), ("p", 2, None)) == []
    assert changes(spark, ("o", 1, [A]), ("o", 2, [A]), ("o", 2, [B]), ("o", 3, None)) == [("o", "A", 2, 0, 20, 0)]


def test_lines_that_do_not_count(spark):
    bad = [item("A", -2, 10), item("A", 1, None), item("B", 0, 5)]
    assert changes(spark, ("o", 1, [A]), ("o", 2, [A, *bad])) == []


def test_empty_feed(spark):
    assert changes(spark) == []
