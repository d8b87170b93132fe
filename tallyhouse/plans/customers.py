"""Customer and loyalty jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators import customers as ops
from tallyhouse.sources.tables import scan_events, scan_table


def loyalty_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    """Members ranked by points, then phone."""
    return ops.loyalty_leaderboard(scan_table(spark, root, "members"))


LOYALTY_LEADERBOARD_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY points DESC NULLS LAST, customer_phone) AS INTEGER) AS rank,
       customer_name, customer_phone, points, tier, total_spent
FROM members
"""


def member_directory(spark: SparkSession, root: str) -> DataFrame:
    """Members positioned by name, then phone, for the till's picker."""
    return ops.member_directory(scan_table(spark, root, "members"))


MEMBER_DIRECTORY_SQL = """
SELECT customer_phone, customer_name,
       CAST(ROW_NUMBER() OVER (ORDER BY customer_name COLLATE "C" ASC NULLS LAST, customer_phone COLLATE "C") AS INTEGER)
         AS position
FROM members
"""


def _registrations(spark: SparkSession, root: str) -> DataFrame:
    return ops.registration_requests(scan_events(spark, root, "store_events", "register"))


def register_members(spark: SparkSession, root: str) -> DataFrame:
    """The next members table after registrations: the latest per phone wins, with a zero balance."""
    return ops.register_members(scan_table(spark, root, "members"), _registrations(spark, root))


REGISTRATIONS_CTE = """
ev AS (SELECT DISTINCT ON (seq) seq, ts, CASE WHEN json_valid(body) THEN body END AS body
       FROM store_events WHERE kind = 'register'),
reg AS (
  SELECT seq, ts, json_extract_string(body, '$.name') AS name, json_extract_string(body, '$.phone') AS phone
  FROM ev WHERE json_type(body) = 'OBJECT'
    AND json_extract_string(body, '$.name') IS NOT NULL AND json_extract_string(body, '$.phone') IS NOT NULL
)
"""

REGISTER_MEMBERS_SQL = f"""
WITH {REGISTRATIONS_CTE},
w AS (SELECT phone, arg_max_null(name, seq) AS name, arg_max_null(ts, seq) AS ts FROM reg GROUP BY phone)
SELECT customer_phone, customer_name, points, tier, total_spent, joined_date FROM members
WHERE customer_phone NOT IN (SELECT phone FROM w)
UNION ALL
SELECT phone, name, CAST(0 AS BIGINT), 'Bronze', CAST(0 AS DECIMAL(18,6)), ts FROM w
"""


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Members added by registrations under phones not yet taken; the first request wins."""
    return ops.new_members(scan_table(spark, root, "members"), _registrations(spark, root))


INSERT_IF_ABSENT_SQL = f"""
WITH {REGISTRATIONS_CTE},
w AS (SELECT phone, arg_min_null(name, seq) AS name, arg_min_null(ts, seq) AS ts, MIN(seq) AS seq FROM reg GROUP BY phone)
SELECT phone AS customer_phone, name AS customer_name, CAST(0 AS BIGINT) AS points, 'Bronze' AS tier,
       CAST(0 AS DECIMAL(18,6)) AS total_spent, ts AS joined_date, seq
FROM w WHERE phone NOT IN (SELECT customer_phone FROM members)
"""


def customer_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the customers who first bought in a month, how many came back in each later month, and what they spent."""
    return ops.customer_retention(scan_table(spark, root, "invoices"))


CUSTOMER_RETENTION_SQL = """
WITH s AS (SELECT trim(customer_phone, E' \\t\\r\\n') AS phone, date_trunc('month', timezone('UTC', sale_date)) AS month, net_amount
           FROM invoices WHERE sale_date IS NOT NULL AND trim(customer_phone, E' \\t\\r\\n') <> ''),
c AS (SELECT phone, MIN(month) AS cohort FROM s GROUP BY phone),
z AS (SELECT cohort, COUNT(*) AS size FROM c GROUP BY cohort)
SELECT CAST(cohort AS DATE) AS cohort, date_diff('month', cohort, month) AS months_later, size,
       COUNT(DISTINCT phone) AS active, COUNT(DISTINCT phone) / size AS share,
       CAST(COALESCE(SUM(net_amount), 0) AS DECIMAL(38,6)) AS net_total
FROM s JOIN c USING (phone) JOIN z USING (cohort) GROUP BY cohort, month, size
"""
