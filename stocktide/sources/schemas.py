"""Explicit schemas for all input tables. All columns are nullable."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


@dataclass(frozen=True)
class LakeTable:
    """A table ingested from its source through bronze into silver, stored in a folder called ``name``.

    Database sources are read in chunks by ``key``. ``rows_per_file`` overrides the default chunk and bronze file size.
    """

    name: str
    source_name: str
    key: tuple[str, ...]
    schema: StructType = field(compare=False, repr=False)
    rows_per_file: int | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def text_schema(self) -> StructType:
        return _schema(**dict.fromkeys(self.columns, _TEXT))


DEPARTMENTS = LakeTable(
    name="departments",
    source_name="departments",
    key=("department_id",),
    schema=_schema(department_id=_ID, department=_TEXT),
)
PRODUCTS = LakeTable(
    name="products",
    source_name="products",
    key=("product_id",),
    schema=_schema(product_id=_ID, product_name=_TEXT, aisle_id=_ID, department_id=_ID),
)
ORDERS = LakeTable(
    name="orders",
    source_name="grocery_orders",
    key=("order_id",),
    schema=_schema(
        order_id=_ID,
        user_id=_ID,
        eval_set=_TEXT,
        order_number=_INT,
        order_dow=_INT,
        order_hour_of_day=_INT,
        days_since_prior_order=_TEXT,
    ),
)
ORDER_PRODUCTS = LakeTable(
    name="order_products",
    source_name="order_products",
    key=("order_id", "product_id"),
    schema=_schema(
        order_id=_ID, product_id=_ID, add_to_cart_order=_INT, reordered=_INT
    ),
)
LAKE_TABLES = {
    table.name: table for table in (DEPARTMENTS, PRODUCTS, ORDERS, ORDER_PRODUCTS)
}

SCHEMAS = {
    **{table.source_name: table.schema for table in LAKE_TABLES.values()},
    "checkouts": _schema(order_id=_ID, placed_at=_TIME, received_at=_TIME),
    "stock_counts": _schema(product_id=_ID, counted_at=_TIME, on_hand=_INT),
    "restock_policies": _schema(
        product_id=_ID,
        lead_time_days=_INT,
        safety_stock=_INT,
        service_level=DoubleType(),
        pack_size=_INT,
    ),
    "restock_orders": _schema(
        restock_id=_ID,
        product_id=_ID,
        supplier_id=_ID,
        ordered_on=_DATE,
        received_on=_DATE,
        ordered_units=_INT,
        received_units=_INT,
    ),
    "export_records": _schema(file_name=_TEXT, record_number=_ID, record_text=_TEXT),
    "bronze_records": _schema(
        folder=_TEXT,
        run_id=_TEXT,
        file_number=_ID,
        record_number=_ID,
        landed_at=_TIME,
        record_text=_TEXT,
    ),
}


def resolve_lake_tables(tables: Iterable[str | LakeTable]) -> dict[str, LakeTable]:
    """Return table definitions keyed by name. The four built-in tables can also be passed by name."""
    return {
        table.name: table
        for table in (
            LAKE_TABLES[entry] if isinstance(entry, str) else entry for entry in tables
        )
    }
