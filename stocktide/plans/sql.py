"""Reference DuckDB SQL for the lake's jobs, run over the input tables. The tests compare it with the job output."""

from __future__ import annotations

from pyspark.sql.types import StringType

from stocktide.functions.cells import NULL_MARKERS
from stocktide.sources.schemas import LAKE_TABLES, SCHEMAS, LakeTable

CELLS_EXPR = """list_transform(
    regexp_extract_all(record_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
    lambda cell: CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END)"""

_MISSING_VALUE_LITERALS = ", ".join(f"'{marker}'" for marker in ("", *NULL_MARKERS))


def union_all(statements) -> str:
    return "\nUNION ALL\n".join(statements)


def try_cast_integer_sql(string_expr: str, type_name: str) -> str:
    return f"CASE WHEN regexp_full_match({string_expr}, '[+-]?[0-9]+') THEN TRY_CAST({string_expr} AS {type_name}) END"


def inventory_status_sql(reorders: str) -> str:
    return f"""CASE WHEN {reorders} > 5000 THEN 'Critical Restock'
                    WHEN {reorders} > 1000 THEN 'Normal Restock'
                    ELSE 'Stock Sufficient' END"""


def _typed_columns_sql(table: LakeTable) -> str:
    def column_sql(position: int, field) -> str:
        cell = f"nullif(cells[{position}], '')"
        value = (
            cell
            if isinstance(field.dataType, StringType)
            else try_cast_integer_sql(cell, field.dataType.simpleString())
        )
        return f"{value} AS {field.name}"

    return ", ".join(
        column_sql(position, field)
        for position, field in enumerate(table.schema, start=1)
    )


def null_cell_count_sql(table: LakeTable) -> str:
    return " + ".join(f"({column} IS NULL)::INT" for column in table.columns)


def blanks_as_null_sql(table: LakeTable) -> str:
    """Return a subquery that mimics a CSV round trip: all columns become strings, and empty strings become null."""
    columns = ", ".join(
        f"nullif({column}::VARCHAR, '') AS {column}" for column in table.columns
    )
    return f"(SELECT {columns} FROM {table.source_name})"


def gold_model_sql(departments: str, products: str, order_lines: str) -> str:
    return f"""
SELECT *, {inventory_status_sql("total_times_reordered")} AS inventory_status
FROM (SELECT product_id, product_name, department,
             (SELECT count(order_id) FROM {order_lines} line WHERE line.product_id = listed.product_id) AS total_units_sold,
             (SELECT ifnull(sum(reordered), 0)::BIGINT FROM {order_lines} line WHERE line.product_id = listed.product_id)
                 AS total_times_reordered
      FROM {products} listed LEFT JOIN {departments} named USING (department_id))"""


# Common table expressions shared by several queries.
ORDER_DAYS = """order_days AS (
    SELECT order_id, min(placed_at) AS placed_at, min(placed_at)::DATE AS day
    FROM checkouts WHERE placed_at IS NOT NULL GROUP BY order_id)"""

SILVER = (
    f"bronze AS (SELECT *, {CELLS_EXPR} AS cells FROM bronze_records WHERE record_number <> 0),\n"
    + ",\n".join(
        f"silver_{name} AS (SELECT {_typed_columns_sql(table)}, run_id, file_number, record_number "
        f"FROM bronze WHERE folder = '{name}')"
        for name, table in LAKE_TABLES.items()
    )
)

COMPLETE_RUNS = f"""complete_runs AS (
    SELECT run_id FROM bronze_records WHERE folder IN {tuple(LAKE_TABLES)}
    GROUP BY run_id HAVING count(DISTINCT folder) = 4)"""

_STAGED = f"""
exported AS (SELECT *, {CELLS_EXPR} AS cells FROM export_records),
headers AS (SELECT file_name, cells AS names FROM exported WHERE record_number = 0),
screened AS (
    SELECT file_name, record_number,
           list_transform(cells, lambda cell: CASE WHEN NOT list_contains([{_MISSING_VALUE_LITERALS}], cell) THEN cell END) AS cells,
           CASE WHEN len(cells) > len(names) THEN 'surplus_cells'
                WHEN list_max(list_transform(cells, lambda cell: length(cell))) > 500 THEN 'too_long'
           END AS reject_reason
    FROM exported JOIN headers USING (file_name) WHERE record_number <> 0),
staged AS (SELECT * FROM screened WHERE reject_reason IS NULL)"""

_LINEAGE_COLUMNS = "run_id, file_number, record_number"

SEED_STAGING_TABLES = f"""
WITH {_STAGED},
named AS (SELECT file_name, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM headers),
loaded AS (
    SELECT *, CASE WHEN reject_reason IS NULL THEN cells[place] END AS cell
    FROM named LEFT JOIN screened USING (file_name))
SELECT upper(file_name[:-5]) AS table_name, upper(name) AS column_name,
       count(record_number) - count(reject_reason) AS rows_loaded, count(reject_reason) AS rows_rejected,
       rows_loaded - count(cell) AS null_values, count(DISTINCT cell) AS distinct_values,
       ifnull(sum(length(cell)), 0)::BIGINT AS total_chars
FROM loaded GROUP BY file_name, name"""

STAGE_PRODUCTS_AS_TEXT = f"""
WITH {_STAGED}
SELECT record_number, staged.cells[1] AS product_id, staged.cells[2] AS product_name,
       staged.cells[3] AS aisle_id, staged.cells[4] AS department_id, screened.reject_reason
FROM screened LEFT JOIN staged USING (file_name, record_number) WHERE file_name = 'products.csv'"""

BRONZE_CELLS_LANDED = union_all(
    f"""SELECT '{name}' AS folder, '{column}' AS column_name, count(*) AS rows_landed,
               count(*) - count({column}) AS empty_cells, ifnull(sum(length({column})), 0)::BIGINT AS total_chars
        FROM {blanks_as_null_sql(table)}"""
    for name, table in LAKE_TABLES.items()
    for column in table.columns
)

EXTRACT_PRODUCTS_TO_BRONZE = (
    f"SELECT * FROM {blanks_as_null_sql(LAKE_TABLES['products'])}"
)

BRONZE_TO_SILVER = f"WITH {SILVER}\n" + union_all(
    f"""SELECT '{name}' AS table_name, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count({field.name}) AS null_values, count(DISTINCT {field.name}) AS distinct_values,
               ifnull(sum({"length" if isinstance(field.dataType, StringType) else ""}({field.name})), 0)
                   ::DECIMAL(38, 0) AS value_total
        FROM silver_{name}"""
    for name, table in LAKE_TABLES.items()
    for field in table.schema
)

SILVER_DEPARTMENTS = (
    f"WITH {SILVER} SELECT * EXCLUDE ({_LINEAGE_COLUMNS}) FROM silver_departments"
)

SILVER_PRODUCTS = (
    f"WITH {SILVER} SELECT * EXCLUDE ({_LINEAGE_COLUMNS}) FROM silver_products"
)

SILVER_ORDER_PRODUCTS = (
    f"WITH {SILVER} SELECT * EXCLUDE ({_LINEAGE_COLUMNS}) FROM silver_order_products"
)

SILVER_ORDERS = (
    f"WITH {SILVER} SELECT * EXCLUDE ({_LINEAGE_COLUMNS}) FROM silver_orders"
)


def _first_invalid_number_sql(table: LakeTable) -> str:
    return " ".join(
        f"WHEN cells[{position}] <> '' AND {try_cast_integer_sql(f'cells[{position}]', field.dataType.simpleString())} IS NULL "
        f"THEN '{field.name}'"
        for position, field in enumerate(table.schema, start=1)
        if not isinstance(field.dataType, StringType)
    )


_VALIDATED = union_all(
    f"SELECT *, len(cells) - {len(table.columns)} AS surplus, CASE {_first_invalid_number_sql(table)} END AS bad "
    f"FROM bronze WHERE folder = '{name}'"
    for name, table in LAKE_TABLES.items()
)

SILVER_QUARANTINE = f"""
WITH {SILVER}, judged AS ({_VALIDATED})
SELECT folder, {_LINEAGE_COLUMNS}, record_text,
       CASE WHEN surplus < 0 THEN 'too_few_cells' WHEN surplus > 0 THEN 'too_many_cells'
            ELSE 'bad_number' END AS reason,
       CASE WHEN surplus = 0 THEN bad END AS bad_column
FROM judged WHERE surplus <> 0 OR bad IS NOT NULL"""

SILVER_LINES_UPSERT = f"""
WITH {SILVER},
sound_files AS (
    SELECT run_id, file_number FROM bronze_records
    WHERE folder = 'order_products' AND record_number = 0
      AND lower(record_text) = 'order_id,product_id,add_to_cart_order,reordered'),
winners AS (
    SELECT *, (add_to_cart_order, reordered) AS line
    FROM silver_order_products JOIN sound_files USING (run_id, file_number)
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY run_id, order_id, product_id ORDER BY file_number DESC, record_number DESC) = 1),
compared AS (
    SELECT *, line IS DISTINCT FROM lag(line) OVER (PARTITION BY order_id, product_id ORDER BY run_id) AS changed
    FROM winners)
SELECT order_id, product_id, last(add_to_cart_order ORDER BY run_id) AS add_to_cart_order,
       last(reordered ORDER BY run_id) AS reordered, min(run_id) AS first_run_id,
       max(run_id) FILTER (changed) AS changed_run_id
FROM compared GROUP BY order_id, product_id"""

PRODUCT_HISTORY = f"""
WITH {SILVER},
runs AS (
    SELECT run_id, row_number() OVER (ORDER BY run_id) AS run, lead(run_id) OVER (ORDER BY run_id) AS next_run_id
    FROM (SELECT DISTINCT run_id FROM bronze_records WHERE folder = 'products')),
winners AS (
    SELECT * FROM silver_products JOIN runs USING (run_id) WHERE product_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, product_id ORDER BY file_number DESC, record_number DESC) = 1),
stretches AS (
    SELECT *, run - row_number() OVER (
        PARTITION BY product_id, product_name, aisle_id, department_id ORDER BY run) AS stretch
    FROM winners)
SELECT product_id, min(run_id) AS valid_from_run, last(next_run_id ORDER BY run) AS valid_to_run,
       valid_to_run IS NULL AS is_current, product_name, aisle_id, department_id
FROM stretches GROUP BY product_id, product_name, aisle_id, department_id, stretch"""

_ORDER_DIFFERENCES = ", ".join(
    f"CASE WHEN earlier.{column} IS DISTINCT FROM later.{column} THEN '{column}' END"
    for column in LAKE_TABLES["orders"].columns[1:]
)

ORDERS_RUN_DIFF = f"""
WITH {SILVER}, {COMPLETE_RUNS},
steps AS (
    SELECT run_id AS later_run, lag(run_id) OVER (ORDER BY run_id) AS earlier_run FROM complete_runs
    QUALIFY earlier_run IS NOT NULL),
winners AS (
    SELECT * FROM silver_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id, order_id ORDER BY file_number DESC, record_number DESC) = 1),
earlier AS (SELECT * FROM winners JOIN steps ON run_id = earlier_run),
later AS (SELECT * FROM winners JOIN steps ON run_id = later_run)
SELECT * FROM (
    SELECT later_run AS run_id, order_id, earlier_run AS previous_run_id,
           CASE WHEN earlier.run_id IS NULL THEN 'inserted' WHEN later.run_id IS NULL THEN 'deleted'
                ELSE 'updated' END AS change_type,
           CASE WHEN change_type = 'updated' THEN concat_ws(',', {_ORDER_DIFFERENCES}) END AS changed_columns
    FROM earlier FULL JOIN later USING (later_run, earlier_run, order_id))
WHERE changed_columns IS DISTINCT FROM ''"""

ORDER_GAP_TO_NUMBER = r"""
SELECT order_id, days_since_prior_order, CASE WHEN gap_state = 'number' THEN bare::DOUBLE END AS gap_days, gap_state
FROM (SELECT *, trim(days_since_prior_order, ' ') AS bare,
             CASE WHEN ifnull(lower(bare), '') IN ('', 'nan') THEN 'missing'
                  WHEN regexp_full_match(bare, '[+-]?[0-9]{1,15}(\.[0-9]+)?') THEN 'number'
                  ELSE 'invalid' END AS gap_state
      FROM grocery_orders)"""

INGEST_WORKFLOW = union_all(
    f"""SELECT '{name}' AS table_name, count(*) AS source_rows, count(*) AS bronze_rows, count(*) AS silver_rows,
               count(DISTINCT ({", ".join(table.columns)})) AS distinct_rows,
               ifnull(sum({null_cell_count_sql(table)}), 0)::BIGINT AS null_cells
        FROM {blanks_as_null_sql(table)}"""
    for name, table in LAKE_TABLES.items()
)

PRODUCT_SALES = """
FROM order_products
SELECT product_id, count(order_id) AS total_units_sold, sum(reordered)::BIGINT AS total_times_reordered
GROUP BY ALL"""

PRODUCT_INFO = "SELECT product_id, product_name, department FROM products LEFT JOIN departments USING (department_id)"

GOLD_REORDER_STATUS = gold_model_sql("departments", "products", "order_products")

GOLD = f"gold AS ({GOLD_REORDER_STATUS})"

GOLD_BUILD_AND_TEST = f"""
WITH {GOLD}
SELECT *, failures = 0 AS passed FROM (
    SELECT 'stg_order_products' AS model_name, 'reordered' AS column_name, 'not_null' AS test_name,
           count(*) AS rows_tested, count(*) - count(reordered) AS failures
    FROM order_products
    UNION ALL
    SELECT 'gold_reorder_status', 'product_id', 'not_null', count(*), count(*) - count(product_id) FROM gold
    UNION ALL
    SELECT 'gold_reorder_status', 'product_id', 'unique', (SELECT count(*) FROM gold), count(product_id)
    FROM (SELECT product_id FROM gold GROUP BY ALL HAVING count(*) > 1))"""

GOLD_FROM_ALL_RUNS = f"WITH {SILVER} {gold_model_sql('silver_departments', 'silver_products', 'silver_order_products')}"

_GOLD_INPUTS = ("departments", "products", "order_products")

_LATEST_RUN_INPUTS = [
    f"(SELECT * FROM silver_{name} WHERE run_id = (FROM latest))"
    for name in _GOLD_INPUTS
]

GOLD_FROM_LATEST_RUN = f"""
WITH {SILVER}, {COMPLETE_RUNS}, latest AS (SELECT max(run_id) FROM complete_runs)
SELECT *, (FROM latest) AS run_id FROM ({gold_model_sql(*_LATEST_RUN_INPUTS)})"""

GOLD_INCREMENTAL_MERGE = f"""
WITH delivered AS (
    SELECT product_id, ifnull(month, 'undated') AS delivery, count(order_id) AS units,
           ifnull(sum(reordered), 0) AS reorders
    FROM order_products
         LEFT JOIN (SELECT order_id, strftime(min(received_at), '%Y-%m') AS month FROM checkouts GROUP BY ALL)
         USING (order_id)
    WHERE product_id IS NOT NULL GROUP BY ALL),
running AS (SELECT *, sum(reorders) OVER (PARTITION BY product_id ORDER BY delivery) AS so_far FROM delivered),
judged AS (SELECT *, {inventory_status_sql("so_far")} AS status FROM running),
compared AS (
    SELECT *, status IS DISTINCT FROM lag(status) OVER (PARTITION BY product_id ORDER BY delivery) AS changed
    FROM judged)
SELECT product_id, sum(units)::BIGINT AS total_units_sold, sum(reorders)::BIGINT AS total_times_reordered,
       arg_max(status, delivery) AS inventory_status, max(delivery) AS last_delivery,
       max(delivery) FILTER (changed) AS status_since
FROM compared GROUP BY product_id"""

GOLD_GATED_PUBLISH = f"""
WITH {GOLD}
SELECT *, CASE WHEN product_id IS NULL THEN 'null_key'
               WHEN count(*) OVER (PARTITION BY product_id) > 1 THEN 'conflict' ELSE 'published' END AS outcome
FROM (SELECT *, count(*) AS copies FROM gold GROUP BY ALL)"""

ORDER_LINE_FACT = f"""
WITH {ORDER_DAYS},
placed AS (
    SELECT order_id, min(user_id) AS user_id, min(order_number) AS order_number, min(order_dow) AS order_dow,
           min(order_hour_of_day) AS order_hour_of_day
    FROM grocery_orders GROUP BY ALL),
listed AS (
    SELECT product_id, min(product_name) AS product_name, min(department_id) AS department_id
    FROM products GROUP BY ALL),
named AS (SELECT department_id, min(department) AS department FROM departments GROUP BY ALL)
SELECT order_id, product_id, add_to_cart_order, reordered, user_id, order_number, order_dow, order_hour_of_day,
       day AS order_date, product_name, department_id, department
FROM order_products LEFT JOIN placed USING (order_id) LEFT JOIN order_days USING (order_id)
     LEFT JOIN listed USING (product_id) LEFT JOIN named USING (department_id)"""

_STAGING_INPUTS = [
    f"(SELECT {_typed_columns_sql(LAKE_TABLES[name])} FROM staged WHERE file_name = '{name}.csv')"
    for name in _GOLD_INPUTS
]

FULL_REFRESH = f"WITH {_STAGED} {gold_model_sql(*_STAGING_INPUTS)}"

GOLD_STATUSES_BY_RUN = f"""
WITH {SILVER}, {COMPLETE_RUNS},
sales AS (
    SELECT run_id, product_id, count(order_id) AS units, sum(reordered) AS reorders
    FROM silver_order_products GROUP BY ALL)
SELECT run_id, {inventory_status_sql("reorders")} AS inventory_status, count(*) AS product_count,
       ifnull(sum(units), 0)::BIGINT AS total_units_sold, ifnull(sum(reorders), 0)::BIGINT AS total_times_reordered
FROM complete_runs JOIN silver_products USING (run_id)
     LEFT JOIN silver_departments USING (run_id, department_id) LEFT JOIN sales USING (run_id, product_id)
GROUP BY ALL"""

_PLANNING_FOLDERS = {
    "checkouts": "checkout_messages",
    "restock_orders": "purchases",
    "stock_counts": "shelf_counts",
    "restock_policies": "policies",
}
_TOTAL_EXPRS_BY_TYPE = {
    "date": "ifnull(sum({} - DATE '1970-01-01'), 0)",
    "timestamp_ntz": "ifnull(sum(epoch_us({})), 0)",
    "double": "NULL",
}

PLANNING_COLUMNS = union_all(
    f"""SELECT '{folder}' AS folder, '{field.name}' AS column_name, count(*) AS row_count,
               count(*) - count({field.name}) AS null_values, count(DISTINCT {field.name}) AS distinct_values,
               {_TOTAL_EXPRS_BY_TYPE.get(field.dataType.typeName(), "ifnull(sum({}), 0)").format(field.name)}::DECIMAL(38, 0)
                   AS value_total
        FROM {source}"""
    for source, folder in _PLANNING_FOLDERS.items()
    for field in SCHEMAS[source]
)
