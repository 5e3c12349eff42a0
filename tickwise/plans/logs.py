"""Log structuring: component log lines to a day-partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators.logs import structure_logs
from tickwise.operators.storage import write_partitioned
from tickwise.session import read_table, spread, use_utc, work_path

LOG_STRUCTURING_SQL = r"""WITH m AS (
  SELECT path, line_no, value,
    regexp_extract(value, '([^/]*)$', 1) AS base_name,
    regexp_extract(value,
      '^(\d{4}-\d{2}-\d{2})[T ](\d{2}:\d{2})(?::(\d{2})(?:[.,](\d+))?)?(Z|[+-]\d{2}:?\d{2})? (?i:(TRACE|DEBUG|INFO|NOTICE|WARN|WARNING|ERR|ERROR|CRIT|CRITICAL|FATAL|SEVERE)) (.*)$',
      ['d', 'hm', 's', 'f', 'z', 'level', 'msg']) AS g
  FROM log_lines
), t AS (
  SELECT *, TRY_CAST(g.d || 'T' || g.hm || ':' || CASE WHEN g.s = '' THEN '00' ELSE g.s END
      || CASE WHEN g.f = '' THEN '' ELSE '.' || left(g.f, 6) END
      || CASE WHEN g.z = '' OR g.z = 'Z' THEN '+00:00'
              WHEN length(g.z) = 5 THEN left(g.z, 3) || ':' || right(g.z, 2) ELSE g.z END
      AS TIMESTAMPTZ) AS ts
  FROM m
)
SELECT path, line_no,
  CASE WHEN regexp_extract(path, '([^/]*)$', 1) LIKE 'producer%' THEN 'producer'
       WHEN regexp_extract(path, '([^/]*)$', 1) LIKE 'spark%' THEN 'spark' END AS type,
  ts AS "timestamp",
  CASE WHEN ts IS NOT NULL THEN g.level END AS level,
  CASE WHEN ts IS NOT NULL THEN g.msg ELSE value END AS message,
  CAST(ts AS DATE) AS dt
FROM t"""


def log_structuring(spark: SparkSession, base: str) -> DataFrame:
    """Structure every log line and store the result partitioned by day; returns the stored rows."""
    use_utc(spark)
    rows = structure_logs(spread(read_table(spark, base, "log_lines")))
    out = work_path(spark, "log_structuring")
    write_partitioned(rows, out, "timestamp", cluster=("path",), order=("line_no",))
    return spark.read.parquet(out).select("path", "line_no", "type", "timestamp", "level",
                                          "message", "dt")
