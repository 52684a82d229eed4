"""Declared schemas of the raw sales data mart tables.

Every job reads its inputs with these schemas instead of inferring them, so a
file that lost a column or changed a type is caught at the door rather than
deep inside a join.  The order of the fields is the declared column order.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY_LINE = T.DecimalType(14, 2)
MONEY_UNIT = T.DecimalType(12, 2)

SALES_AREAS = T.StructType(
    [
        T.StructField("area_id", T.IntegerType()),
        T.StructField("area_code", T.StringType()),
        T.StructField("area_name", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("center_lat", T.DoubleType()),
        T.StructField("center_lon", T.DoubleType()),
        T.StructField("active", T.BooleanType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("sku", T.StringType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("pack_size", T.StringType()),
        T.StructField("list_price", MONEY_UNIT),
        T.StructField("launched_on", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)

OUTLETS = T.StructType(
    [
        T.StructField("outlet_id", T.LongType()),
        T.StructField("outlet_code", T.StringType()),
        T.StructField("outlet_name", T.StringType()),
        T.StructField("area_id", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("status", T.StringType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

OUTLET_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("outlet_id", T.LongType()),
        T.StructField("op", T.StringType()),
        T.StructField("changed_at", T.TimestampNTZType()),
        T.StructField("outlet_code", T.StringType()),
        T.StructField("outlet_name", T.StringType()),
        T.StructField("area_id", T.IntegerType()),
        T.StructField("channel", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("status", T.StringType()),
    ]
)

INVOICES = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("invoice_no", T.StringType()),
        T.StructField("outlet_id", T.LongType()),
        T.StructField("rep_code", T.StringType()),
        T.StructField("doc_type", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("invoice_ts", T.TimestampNTZType()),
        T.StructField("total_amount", MONEY_LINE),
        T.StructField("note", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("row_guid", T.StringType()),
    ]
)

INVOICE_LINES = T.StructType(
    [
        T.StructField("invoice_id", T.LongType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("unit_price", MONEY_UNIT),
        T.StructField("discount_amt", MONEY_UNIT),
        T.StructField("line_amount", MONEY_LINE),
        T.StructField("loaded_at", T.TimestampNTZType()),
    ]
)

# Table name -> declared schema, in the order the nightly loads deliver them.
DECLARED = {
    "sales_areas": SALES_AREAS,
    "products": PRODUCTS,
    "outlets": OUTLETS,
    "outlet_changes": OUTLET_CHANGES,
    "invoices": INVOICES,
    "invoice_lines": INVOICE_LINES,
}
