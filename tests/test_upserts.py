"""Tests for upserts into persisted tables and their side outputs."""

import random
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from quayside.operators.totals import compute_daily_totals
from tests.building import at, make_df
from tests.comparing import assert_same_rows


def make_order(order_id, month=1, loaded_at_seconds=0, price=2.5, region="North"):
    order_date = date(2026, month, 1) if month else None
    return (
        order_id,
        "mug",
        1,
        price,
        order_date,
        None,
        region,
        at(loaded_at_seconds),
        "f.csv",
    )


def make_orders_df(spark, *rows):
    return make_df(spark, rows, "target_orders")


def loads(spark, *batches):
    rows = [
        (seq, n, *row)
        for seq, batch in enumerate(batches, 1)
        for n, row in enumerate(batch)
    ]
    return make_df(spark, rows, "staged_orders")


def test_prices_round_from_shortest_decimal_representation(spark):
    rng = random.Random(2)
    cents = [rng.randrange(10 ** rng.randint(1, 14)) for _ in range(5000)]
    prices = [rng.choice([1, -1]) * float(f"{amount}5e-3") for amount in cents]
    rows = [
        make_order("a", price=price, region=str(n)) for n, price in enumerate(prices)
    ]
    rounded = [
        Decimal(repr(price)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for price in prices
    ]
    revenue_df = compute_daily_totals(make_orders_df(spark, *rows)).select(
        "region", "revenue"
    )
    assert_same_rows(revenue_df, [(str(n), amount) for n, amount in enumerate(rounded)])
