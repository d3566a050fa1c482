"""Login-abuse alerts: adjacent failures, failure bursts and address hopping.

Input is ``login_attempts``: ``attempt_seq`` (arrival id), ``user_name``,
``outcome`` (``success`` / ``fail``), ``ip`` and ``login_ts``.  Rows are matched
per user in ``(login_ts, attempt_seq)`` order; names compare exactly and rows
with a null name are left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chronoflow.operators.ordered import previous_row, time_bucket
from chronoflow.operators.patterns import sliding_matches
from chronoflow.session import run_dir
from chronoflow.sources.files import append_audit_text
from chronoflow.sources.tables import read_table

FAIL = "fail"


def logins(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "login_attempts").where(F.col("user_name").isNotNull())


def adjacent_failures(attempts: DataFrame, n: int = 3, within_seconds: float = 10) -> DataFrame:
    """``n`` adjacent failed logins of one user within the bound; any other login breaks the run."""
    m = sliding_matches(attempts, "user_name", "login_ts", "attempt_seq", n, within_seconds,
                        require=F.col("outcome") == F.lit(FAIL))
    return m.select("user_name", "first_seq",
                    *[F.element_at("steps", i + 1)["login_ts"].alias(f"ts{i + 1}") for i in range(n)])


def login_fail_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Three adjacent failed logins of one user within 10 seconds."""
    return adjacent_failures(logins(spark, root))


def failure_bursts(attempts: DataFrame, n: int = 5, within_seconds: float = 5) -> DataFrame:
    """``n`` failures of one user within the bound, skipping successes in between."""
    fails = attempts.where(F.col("outcome") == F.lit(FAIL))
    m = sliding_matches(fails, "user_name", "login_ts", "attempt_seq", n, within_seconds)
    return m.select("user_name", "first_seq", F.transform("steps", lambda s: s["login_ts"]).alias("fail_times"))


def login_fail_burst(spark: SparkSession, root: str) -> DataFrame:
    """Five failed logins of one user within 5 seconds, successes in between skipped.

    Each alert is also appended as a text line to a fresh folder under ``<work folder>/login_alert_audit``.
    """
    return login_fail_burst_with_audit(spark, root, run_dir(spark, "login_alert_audit"))


def audit_alert_lines(alerts: DataFrame) -> DataFrame:
    """One JSON text line per alert, for the audit copy."""
    return alerts.select(F.to_json(F.struct(*alerts.columns)).alias("line"))


def login_fail_burst_with_audit(spark: SparkSession, root: str, audit_folder: str) -> DataFrame:
    """Burst alerts, with each alert appended as a CRLF-terminated line to an audit folder."""
    alerts = failure_bursts(logins(spark, root))
    append_audit_text(audit_alert_lines(alerts), audit_folder)
    return alerts


def address_changes(attempts: DataFrame, slice_seconds: float = 3600) -> DataFrame:
    """Logins whose address differs (both non-null, exact text) from the user's previous login."""
    bucket = time_bucket("login_ts", slice_seconds)
    prev = previous_row(attempts, ["ip"], ["login_ts", "attempt_seq"], bucket, "_prev", keys="user_name")
    changed = F.col("_prev").isNotNull() & F.col("ip").isNotNull() & F.col("_prev.ip").isNotNull() \
        & (F.col("ip") != F.col("_prev.ip"))
    return prev.where(F.coalesce(changed, F.lit(False))).drop("_prev")


def ip_hopping(attempts: DataFrame, n: int = 5, within_seconds: float = 5) -> DataFrame:
    """``n`` address changes of one user within the bound."""
    m = sliding_matches(address_changes(attempts), "user_name", "login_ts", "attempt_seq", n, within_seconds,
                        carry=["ip"])
    return m.select("user_name", "first_seq", F.transform("steps", lambda s: s["ip"]).alias("ips"))


def login_ip_hopping(spark: SparkSession, root: str) -> DataFrame:
    """Five logins of one user within 5 seconds, each from a different address than the previous login."""
    return ip_hopping(logins(spark, root))


# Expected results as SQL for DuckDB, with the tables registered as views under their names.
LOGIN_FAIL_ALERTS_SQL = """
WITH o AS (
  SELECT user_name, attempt_seq, login_ts, outcome IS NOT DISTINCT FROM 'fail' AS f,
         lead(outcome IS NOT DISTINCT FROM 'fail', 1) OVER w AS f2, lead(outcome IS NOT DISTINCT FROM 'fail', 2) OVER w AS f3,
         lead(login_ts, 1) OVER w AS t2, lead(login_ts, 2) OVER w AS t3
  FROM login_attempts WHERE user_name IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY login_ts, attempt_seq))
SELECT user_name, attempt_seq AS first_seq, login_ts AS ts1, t2 AS ts2, t3 AS ts3 FROM o
WHERE f AND f2 AND f3 AND t3 - login_ts < INTERVAL 10 SECOND
"""

LOGIN_FAIL_BURST_SQL = """
WITH o AS (
  SELECT user_name, attempt_seq, login_ts,
         list(login_ts) OVER (PARTITION BY user_name ORDER BY login_ts, attempt_seq
                              ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS fail_times
  FROM login_attempts WHERE user_name IS NOT NULL AND outcome = 'fail')
SELECT user_name, attempt_seq AS first_seq, fail_times FROM o
WHERE len(fail_times) = 5 AND fail_times[5] - fail_times[1] < INTERVAL 5 SECOND
"""

LOGIN_IP_HOPPING_SQL = """
WITH p AS (
  SELECT *, lag(ip) OVER w AS prev_ip, row_number() OVER w AS rn
  FROM login_attempts WHERE user_name IS NOT NULL
  WINDOW w AS (PARTITION BY user_name ORDER BY login_ts, attempt_seq)),
c AS (SELECT * FROM p WHERE rn > 1 AND ip IS NOT NULL AND prev_ip IS NOT NULL AND ip <> prev_ip),
o AS (
  SELECT user_name, attempt_seq, login_ts,
         list(ip) OVER w AS ips, list(login_ts) OVER w AS ts
  FROM c WINDOW w AS (PARTITION BY user_name ORDER BY login_ts, attempt_seq
                      ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING))
SELECT user_name, attempt_seq AS first_seq, ips FROM o
WHERE len(ts) = 5 AND ts[5] - ts[1] < INTERVAL 5 SECOND
"""
