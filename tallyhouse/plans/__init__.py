"""Jobs: functions of ``(spark, root, ...)`` that read the store tables under
``root`` and return the result of one operator as a lazy DataFrame.

Where a job's result can be stated in SQL, the SQL sits beside it as a
module constant ending in ``_SQL``, written for DuckDB over the same tables
registered as views under their own names; the tests compare the two.
"""

import datetime as _dt

# Reporting defaults: the last day of the data and the 31 dates before it.
AS_OF = _dt.date(2026, 6, 30)
FROM_DATE = _dt.date(2026, 5, 31)
TO_DATE = _dt.date(2026, 6, 30)
