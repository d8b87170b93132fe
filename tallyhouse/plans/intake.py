"""Back-office intake jobs: new products and supplier edits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators import intake as ops
from tallyhouse.session import run_folder
from tallyhouse.sources.tables import scan_events, scan_table


def _validated(spark: SparkSession, root: str) -> DataFrame:
    return ops.validate_products(scan_events(spark, root, "store_events", "product_add"))


def validate_products(spark: SparkSession, root: str) -> DataFrame:
    """New-product submissions checked field by field, or refused with the first failure."""
    return _validated(spark, root).drop("ts", "username")


def add_products(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue rows for submissions accepted and not refused for a duplicate barcode."""
    return ops.added_products(scan_table(spark, root, "products"), _validated(spark, root))


def refused_products(spark: SparkSession, root: str) -> DataFrame:
    """Accepted submissions refused for a duplicate barcode."""
    from pyspark.sql import functions as F

    out = ops.add_products(scan_table(spark, root, "products"), _validated(spark, root))
    return out.filter(F.col("reject_reason").isNotNull()).select("seq", "barcode", "name", "reject_reason")


def update_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Suppliers after the latest edit per id; clashing names are refused."""
    edits = ops.supplier_edits(scan_events(spark, root, "store_events", "supplier_edit"))
    return ops.update_suppliers(scan_table(spark, root, "suppliers"), edits)


UPDATE_SUPPLIERS_SQL = """
WITH ev AS (SELECT DISTINCT ON (seq) seq, CASE WHEN json_valid(body) THEN body END AS body
            FROM store_events WHERE kind = 'supplier_edit'),
e AS (
  SELECT seq, CAST(trim(json_extract_string(body, '$.id')) AS BIGINT) AS id,
         COALESCE(json_extract_string(body, '$.name'), '') AS name,
         COALESCE(json_extract_string(body, '$.contact_person'), '') AS contact_person,
         COALESCE(json_extract_string(body, '$.phone'), '') AS phone,
         COALESCE(json_extract_string(body, '$.email'), '') AS email,
         COALESCE(json_extract_string(body, '$.address'), '') AS address
  FROM ev WHERE json_type(body) = 'OBJECT' AND regexp_full_match(trim(json_extract_string(body, '$.id')), '[+-]?[0-9]+')
),
l AS (SELECT * FROM e QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY seq DESC) = 1),
j AS (
  SELECT s.*, l.name AS e_name, l.contact_person AS e_cp, l.phone AS e_phone, l.email AS e_email,
         l.address AS e_address, l.seq IS NOT NULL AS edited,
         CASE WHEN l.seq IS NOT NULL THEN l.name ELSE s.name END AS final_name
  FROM suppliers s LEFT JOIN l ON l.id = s.id
),
h AS (SELECT final_name, COUNT(*) AS n FROM j WHERE final_name IS NOT NULL GROUP BY final_name),
k AS (SELECT j.*, edited AND COALESCE(h.n, 0) > 1 AS refused FROM j LEFT JOIN h USING (final_name))
SELECT id,
       CASE WHEN edited AND NOT refused THEN e_name ELSE name END AS name,
       CASE WHEN edited AND NOT refused THEN e_cp ELSE contact_person END AS contact_person,
       CASE WHEN edited AND NOT refused THEN e_phone ELSE phone END AS phone,
       CASE WHEN edited AND NOT refused THEN e_email ELSE email END AS email,
       CASE WHEN edited AND NOT refused THEN e_address ELSE address END AS address,
       CASE WHEN refused THEN 'refused' WHEN edited THEN 'edited' ELSE 'none' END AS change
FROM k
"""


def _number_sql(text: str, kind: str) -> str:
    trimmed = f"regexp_replace({text}, '^\\s+|\\s+$', '', 'g')"
    if kind == "decimal":
        pattern = "[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?"
        return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN TRY_CAST({trimmed} AS DECIMAL(38,10)) END"
    return f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN TRY_CAST({trimmed} AS BIGINT) END"


VALIDATED_PRODUCTS_CTE = f"""
ev AS (SELECT DISTINCT ON (seq) seq, ts, username, CASE WHEN json_valid(body) THEN body END AS body
       FROM store_events WHERE kind = 'product_add'),
f AS (
  SELECT seq, ts, username, COALESCE(json_type(body) = 'OBJECT', false) AS obj,
         json_extract_string(body, '$.name') AS name,
         json_extract_string(body, '$.barcode') AS barcode,
         COALESCE(json_extract_string(body, '$.category'), '') AS category,
         COALESCE(json_extract_string(body, '$.buying_price'), '0') AS bp,
         json_extract_string(body, '$.selling_price') AS sp,
         COALESCE(json_extract_string(body, '$.quantity'), '0') AS q,
         COALESCE(json_extract_string(body, '$.min_stock'), '5') AS ms,
         COALESCE(json_extract_string(body, '$.unit'), 'pcs') AS unit,
         COALESCE(json_extract_string(body, '$.supplier'), '') AS supplier
  FROM ev
),
v AS (
  SELECT *, {_number_sql('bp', 'decimal')} AS bpv, {_number_sql('sp', 'decimal')} AS spv,
         {_number_sql('q', 'whole')} AS qv, {_number_sql('ms', 'whole')} AS msv
  FROM f
),
r AS (
  SELECT *, CASE WHEN NOT obj THEN 'bad_json'
                 WHEN name IS NULL OR sp IS NULL THEN 'missing_field'
                 WHEN bpv IS NULL THEN 'invalid_number' WHEN bpv < 0 THEN 'buying_price_negative'
                 WHEN spv IS NULL THEN 'invalid_number' WHEN spv < 0 THEN 'selling_price_negative'
                 WHEN qv IS NULL THEN 'invalid_number' WHEN qv < 0 THEN 'quantity_negative'
                 WHEN msv IS NULL THEN 'invalid_number' WHEN msv < 0 THEN 'min_stock_negative' END AS reject_reason
  FROM v
)
"""

VALIDATE_PRODUCTS_SQL = f"""
WITH {VALIDATED_PRODUCTS_CTE}
SELECT seq, name,
       CASE WHEN reject_reason IS NULL THEN barcode END AS barcode,
       CASE WHEN reject_reason IS NULL THEN category END AS category,
       CASE WHEN reject_reason IS NULL THEN CAST(round(bpv, 2) AS DECIMAL(18,2)) END AS buying_price,
       CASE WHEN reject_reason IS NULL THEN CAST(round(spv, 2) AS DECIMAL(18,2)) END AS selling_price,
       CASE WHEN reject_reason IS NULL THEN qv END AS quantity,
       CASE WHEN reject_reason IS NULL THEN msv END AS min_stock,
       CASE WHEN reject_reason IS NULL THEN unit END AS unit,
       CASE WHEN reject_reason IS NULL THEN supplier END AS supplier,
       reject_reason
FROM r
"""

ADDED_PRODUCTS_CTE = f"""
{VALIDATED_PRODUCTS_CTE},
acc AS (SELECT * FROM r WHERE reject_reason IS NULL),
firsts AS (SELECT barcode, MIN(seq) AS first_seq FROM acc WHERE barcode IS NOT NULL AND barcode <> '' GROUP BY barcode),
chk AS (
  SELECT acc.*, barcode IS NOT NULL AND barcode <> ''
                AND (barcode IN (SELECT barcode FROM products WHERE barcode IS NOT NULL)
                     OR seq > (SELECT first_seq FROM firsts WHERE firsts.barcode = acc.barcode)) AS dup
  FROM acc
),
added AS (
  SELECT *, (SELECT COALESCE(MAX(id), 0) FROM products) + ROW_NUMBER() OVER (ORDER BY seq) AS id
  FROM chk WHERE NOT dup
)
"""

ADD_PRODUCTS_SQL = f"""
WITH {ADDED_PRODUCTS_CTE}
SELECT id, seq,
       CASE WHEN barcode IS NULL OR barcode = '' THEN '890' || lpad(CAST(id AS VARCHAR), 10, '0') ELSE barcode END
         AS barcode,
       name, category, CAST(round(bpv, 2) AS DECIMAL(18,2)) AS buying_price,
       CAST(round(spv, 2) AS DECIMAL(18,2)) AS selling_price, qv AS quantity, msv AS min_stock, unit, supplier,
       ts AS created_at
FROM added
"""


def _write_added(spark: SparkSession, decided: DataFrame, stored: DataFrame, name: str) -> tuple[str, DataFrame]:
    """Write the new rows beside the stored ones as the next table, and the refused requests with their reason."""
    out = run_folder(spark, f"new-{name}")
    decided.write.parquet(f"{out}/decided")
    decided = spark.read.schema(decided.schema).parquet(f"{out}/decided")
    added = decided.where("reject_reason is null").select(*stored.columns)
    stored.union(added).write.parquet(f"{out}/{name}")
    decided.where("reject_reason is not null").select("seq", "reject_reason").write.parquet(f"{out}/refused")
    return out, decided


def add_suppliers(spark: SparkSession, root: str) -> DataFrame:
    """Add suppliers from submitted forms; writes the next suppliers table and the refused forms."""
    stored = scan_table(spark, root, "suppliers")
    # The forms sent for suppliers; an id in them is not used.
    forms = scan_events(spark, root, "store_events", "supplier_edit")
    return _write_added(spark, ops.add_suppliers(forms, stored), stored, "suppliers")[1]


def add_staff(spark: SparkSession, root: str) -> DataFrame:
    """Add cashier accounts from submitted forms; writes the next staff table, an audit row for each and the refused forms."""
    stored = scan_table(spark, root, "staff")
    forms = scan_events(spark, root, "store_events", "register")
    out, decided = _write_added(spark, ops.add_staff(forms, stored), stored, "staff")
    decided.where("reject_reason is null").select(
        F.lit("INSERT").alias("action"), F.col("seq").alias("ref"), F.lit("staff").alias("table_name"),
        F.col("username").alias("record_id"), F.concat(F.lit("Added user "), "username").alias("new_value"), F.col("created_at").alias("at"),
    ).write.parquet(f"{out}/audit")
    return decided


def _added_sql(table: str, key: str, kind: str, noun: str, columns: str) -> str:
    return f"""
WITH ev AS (SELECT DISTINCT ON (seq) seq, ts, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS body
            FROM store_events WHERE kind = '{kind}'),
r AS (SELECT *, json_extract_string(body, '$.name') AS {key} FROM ev),
free AS (SELECT MIN(seq) AS seq FROM r WHERE {key} <> '' AND {key} NOT IN (SELECT {key} FROM {table} WHERE {key} IS NOT NULL) GROUP BY {key}),
n AS (SELECT seq, ROW_NUMBER() OVER (ORDER BY seq) + (SELECT COALESCE(MAX(id), 0) FROM {table}) AS id FROM free)
SELECT seq, id, {key}, {columns},
       CASE WHEN body IS NULL THEN 'bad_json' WHEN COALESCE({key}, '') = '' THEN 'missing_{noun}' WHEN id IS NULL THEN '{noun}_taken' END AS reject_reason
FROM r LEFT JOIN n USING (seq)
"""


ADD_SUPPLIERS_SQL = _added_sql(
    "suppliers", "name", "supplier_edit", "name",
    ", ".join(f"CASE WHEN id IS NOT NULL THEN COALESCE(json_extract_string(body, '$.{c}'), '') END AS {c}"
              for c in ("contact_person", "phone", "email", "address")),
)
ADD_STAFF_SQL = _added_sql(
    "staff", "username", "register", "username",
    "CASE WHEN id IS NOT NULL THEN 'cashier' END AS role, CASE WHEN id IS NOT NULL THEN username END AS full_name, "
    "CASE WHEN id IS NOT NULL THEN ts END AS created_at",
)
