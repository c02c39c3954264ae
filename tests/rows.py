"""Small hand-built order lines for the golden and edge cases (made up for the tests)."""

from __future__ import annotations

from lanewatch.schemas import ORDER_LINES

_DEFAULTS = {
    "late_delivery_risk": 0, "delivery_status": "Late delivery", "discount_rate": 0.1, "profit_ratio": 0.2,
    "product_name": "Brake pad", "category_name": "Brakes", "order_status": "complete",
    "customer_id": 7, "customer_segment": "Consumer", "product_price": 10.0, "sales": 10.0,
    "order_zipcode": None, "extracted_at": None,
}


def lines_frame(spark, rows: list[dict]):
    import datetime as dt
    full = []
    for i, r in enumerate(rows):
        row = {**_DEFAULTS, "line_id": 100 + i, "file_row": i,
               "extracted_at": dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc), **r}
        full.append(tuple(row.get(f.name) for f in ORDER_LINES))
    return spark.createDataFrame(full, ORDER_LINES)


GOLDEN = [
    dict(order_id=10, order_date="1/31/2018 22:56", ship_date="2/3/2018 22:56", ship_days_real=3.0,
         ship_days_sched=4.0, quantity=1.0, market="Europe", order_region="West", shipping_mode="Standard"),
    dict(order_id=10, order_date="1/31/2018 22:56", ship_date="2/6/2018 22:56", ship_days_real=6.0,
         ship_days_sched=4.0, quantity=5.0, market="Europe", order_region="West", shipping_mode="Standard"),
    dict(order_id=11, order_date="2/1/2018 0:05", ship_date="2/7/2018 0:05", ship_days_real=6.0,
         ship_days_sched=4.0, quantity=None, market="Europe", order_region="West", shipping_mode="Standard"),
    dict(order_id=12, order_date="2/2/2018 9:00", ship_date="2/4/2018 9:00", ship_days_real=2.0,
         ship_days_sched=1.0, quantity=2.0, market="NA", order_region="West", shipping_mode="First"),
    dict(order_id=13, order_date="junk", ship_date="2/5/2018 9:00", ship_days_real=2.0,
         ship_days_sched=2.0, quantity=3.0, market="LATAM", order_region="South", shipping_mode="Second"),
    dict(order_id=None, order_date="2/3/2018 9:00", ship_date="2/5/2018 9:00", ship_days_real=2.0,
         ship_days_sched=2.0, quantity=100.0, market="LATAM", order_region="South", shipping_mode="Second"),
]
