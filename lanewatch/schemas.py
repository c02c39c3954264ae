"""Column lists, missing-value tokens and the fixed schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

# Export headers of the raw order file and the clean names they map to, in the
# order the clean table keeps them.
RAW_HEADERS = {
    "Order Id": "order_id",
    "order date (DateOrders)": "order_date",
    "shipping date (DateOrders)": "ship_date",
    "Days for shipping (real)": "ship_days_real",
    "Days for shipment (scheduled)": "ship_days_sched",
    "Late_delivery_risk": "late_delivery_risk",
    "Delivery Status": "delivery_status",
    "Order Item Quantity": "quantity",
    "Order Item Discount Rate": "discount_rate",
    "Order Item Profit Ratio": "profit_ratio",
    "Product Name": "product_name",
    "Category Name": "category_name",
    "Market": "market",
    "Order Region": "order_region",
    "Order Status": "order_status",
    "Shipping Mode": "shipping_mode",
    "Customer Id": "customer_id",
    "Customer Segment": "customer_segment",
}

# Field values read as missing, matched exactly (the pandas CSV defaults).
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# A line without these cannot be placed or timed and is dropped.
CRITICAL_COLUMNS = ["order_id", "order_date", "ship_date", "ship_days_real", "ship_days_sched"]

# Numeric columns whose gaps take the column median.
MEDIAN_COLUMNS = ["quantity", "discount_rate", "profit_ratio"]

# Text columns whose gaps take the literal below.
LABEL_COLUMNS = ["delivery_status", "order_status", "shipping_mode", "product_name",
                 "category_name", "market", "order_region", "customer_segment"]
UNKNOWN = "Unknown"

LANE = ["market", "order_region", "shipping_mode"]

ANOMALY_FEATURES = ["delay_days", "quantity", "discount_rate", "profit_ratio"]

RISK_TIERS = ["HIGH", "MEDIUM", "LOW", "NORMAL"]

# Date formats of the export, tried in order.
DATE_FORMATS = ["M/d/yyyy H:mm", "yyyy-MM-dd HH:mm:ss"]

ORDER_LINES = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("ship_date", T.StringType()),
    T.StructField("ship_days_real", T.DoubleType()),
    T.StructField("ship_days_sched", T.DoubleType()),
    T.StructField("late_delivery_risk", T.IntegerType()),
    T.StructField("delivery_status", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("discount_rate", T.DoubleType()),
    T.StructField("profit_ratio", T.DoubleType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("order_region", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("shipping_mode", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_segment", T.StringType()),
    T.StructField("product_price", T.DoubleType()),
    T.StructField("sales", T.DoubleType()),
    T.StructField("order_zipcode", T.StringType()),
    T.StructField("file_row", T.LongType()),
    T.StructField("extracted_at", T.TimestampType()),
])

# The cleaned lane scorecard as written by preprocessing.
CLEAN_LANES = T.StructType([
    T.StructField("supplier_id", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("order_region", T.StringType()),
    T.StructField("shipping_mode", T.StringType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("avg_delay_days", T.DoubleType()),
    T.StructField("late_rate", T.DoubleType()),
    T.StructField("avg_quantity", T.DoubleType()),
])

# The cleaned orders as written by preprocessing: one row per order.
CLEAN_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("order_date_str", T.StringType()),
    T.StructField("ship_date_str", T.StringType()),
    T.StructField("ship_days_real", T.DoubleType()),
    T.StructField("ship_days_sched", T.DoubleType()),
    T.StructField("delay_days", T.DoubleType()),
    T.StructField("is_delayed", T.IntegerType()),
    T.StructField("late_delivery_risk", T.IntegerType()),
    T.StructField("delivery_status", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("discount_rate", T.DoubleType()),
    T.StructField("profit_ratio", T.DoubleType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("order_region", T.StringType()),
    T.StructField("shipping_mode", T.StringType()),
    T.StructField("order_year", T.IntegerType()),
    T.StructField("order_month", T.IntegerType()),
])

LANE_SCORES = T.StructType([
    T.StructField("supplier_id", T.LongType()),
    T.StructField("market", T.StringType()),
    T.StructField("order_region", T.StringType()),
    T.StructField("shipping_mode", T.StringType()),
    T.StructField("total_orders", T.LongType()),
    T.StructField("avg_delay_days", T.DecimalType(10, 2)),
    T.StructField("late_rate", T.DecimalType(6, 2)),
    T.StructField("avg_quantity", T.DecimalType(10, 2)),
    T.StructField("created_at", T.TimestampType()),
])

ORDER_STORE = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("supplier_id", T.LongType()),
    T.StructField("order_date", T.DateType()),
    T.StructField("ship_date", T.DateType()),
    T.StructField("ship_days_real", T.DoubleType()),
    T.StructField("ship_days_sched", T.DoubleType()),
    T.StructField("delay_days", T.DecimalType(10, 2)),
    T.StructField("is_delayed", T.IntegerType()),
    T.StructField("late_delivery_risk", T.IntegerType()),
    T.StructField("delivery_status", T.StringType()),
    T.StructField("order_status", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("discount_rate", T.DecimalType(8, 4)),
    T.StructField("profit_ratio", T.DecimalType(8, 4)),
    T.StructField("product_name", T.StringType()),
    T.StructField("category_name", T.StringType()),
    T.StructField("market", T.StringType()),
    T.StructField("order_region", T.StringType()),
    T.StructField("shipping_mode", T.StringType()),
    T.StructField("order_year", T.IntegerType()),
    T.StructField("order_month", T.IntegerType()),
    T.StructField("created_at", T.TimestampType()),
])

DETECTIONS = T.StructType([
    T.StructField("result_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("anomaly_score", T.DecimalType(10, 6)),
    T.StructField("is_anomaly", T.IntegerType()),
    T.StructField("risk_level", T.StringType()),
    T.StructField("delay_days", T.DecimalType(10, 2)),
    T.StructField("quantity", T.DoubleType()),
    T.StructField("discount_rate", T.DecimalType(8, 4)),
    T.StructField("profit_ratio", T.DecimalType(8, 4)),
    T.StructField("detected_at", T.TimestampType()),
])

STORED_TABLES = {"lane_scores": LANE_SCORES, "order_store": ORDER_STORE, "detections": DETECTIONS}

# Text limits of the stored tables, in characters.
ORDER_TEXT_LIMITS = {"delivery_status": 50, "order_status": 50, "product_name": 200,
                     "category_name": 100, "market": 100, "order_region": 100,
                     "shipping_mode": 50}
LANE_TEXT_LIMITS = {"market": 100, "order_region": 100, "shipping_mode": 50}

# Columns a merge may change on a stored row that is matched again.
LANE_UPDATE_COLUMNS = ["total_orders", "avg_delay_days", "late_rate", "avg_quantity"]
ORDER_UPDATE_COLUMNS = ["delay_days", "is_delayed", "late_delivery_risk", "delivery_status"]
