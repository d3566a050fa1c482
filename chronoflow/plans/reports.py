"""Reports on shop and app use: clean clicks, paths to a purchase, active devices, loyal members."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chronoflow.functions.jsonlogs import string_field
from chronoflow.operators.ordered import partitions_for, time_bucket
from chronoflow.plans.activity import load_activity_rows
from chronoflow.plans.logs import app_logs, with_parsed
from chronoflow.session import run_dir
from chronoflow.sources.files import set_aside
from chronoflow.sources.tables import read_table

BEHAVIORS = ("pv", "cart", "fav", "buy")


def clean_clicks(spark: SparkSession, root: str, table: str = "clean_clicks") -> DataFrame:
    """The shop's click table: each click once however often it was delivered, behaviors in one spelling, stored by day.

    Every run writes a fresh folder and then points the view ``table`` at it, so a second run replaces the rows.  Clicks
    without user or item, or with an unknown behavior, go whole to a new folder under ``<work folder>/click_rejects``.
    """
    clicks, cleaned = read_table(spark, root, "behavior_events"), F.lower(F.trim("behavior"))
    good = F.coalesce(F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & cleaned.isin(*BEHAVIORS), F.lit(False))
    set_aside(clicks.where(~good), "click_rejects")
    category = F.min(F.when(F.col("category_id").isNotNull(), F.struct("event_seq", "category_id")))
    once = clicks.where(good).withColumn("behavior", cleaned).groupBy("user_id", "item_id", "behavior", "event_ts").agg(
        F.min("event_seq").alias("event_seq"), category["category_id"].alias("category_id"))
    folder = run_dir(spark, table)
    once.withColumn("day", F.to_date("event_ts")).write.partitionBy("day").parquet(folder)
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS SELECT event_seq, user_id, item_id, category_id, behavior, event_ts, "
              f"CAST(day AS date) AS day FROM parquet.`{folder}`")
    return spark.table(table)


CLEAN_CLICKS_SQL = """
SELECT min(event_seq) AS event_seq, user_id, item_id, arg_min(category_id, event_seq) FILTER (category_id IS NOT NULL) AS category_id,
       lower(trim(behavior, ' ')) AS behavior, event_ts, event_ts::DATE AS day
FROM behavior_events
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND lower(trim(behavior, ' ')) IN ('pv', 'cart', 'fav', 'buy')
GROUP BY user_id, item_id, lower(trim(behavior, ' ')), event_ts
"""


def purchase_paths(spark: SparkSession, root: str, slice_hours: float = 6) -> DataFrame:
    """For each purchase, the buyer's views of the item before it and the last time it went into the cart.

    What a buyer did with an item is summed up per time slice first, so that no task scans a long history.
    """
    pair = ["user_id", "item_id"]
    events = read_table(spark, root, "behavior_events")
    n = partitions_for(events)
    actions = events.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull() & F.col("behavior").isin("pv", "cart", "buy"))
    actions = actions.withColumn("slice", time_bucket("event_ts", slice_hours * 3600)).repartition(n, *pair, "slice")
    actions = actions.groupBy(*pair, "slice", "behavior", "event_ts").agg(F.min("event_seq").alias("buy_seq"))
    when = lambda kind: F.when(F.col("behavior") == kind, F.col("event_ts"))
    steps = {"views": F.count(when("pv")), "first_view_ts": F.min(when("pv")), "last_view_ts": F.max(when("pv")), "last_cart_ts": F.max(when("cart"))}
    earlier = Window.partitionBy(*pair).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    add_up = {"views": F.sum, "first_view_ts": F.min, "last_view_ts": F.max, "last_cart_ts": F.max}
    before = actions.groupBy(*pair, "slice").agg(*(step.alias(name) for name, step in steps.items())).repartition(n, *pair).select(
        *pair, "slice", *(add_up[name](name).over(earlier).alias(f"old_{name}") for name in steps))
    so_far = Window.partitionBy(*pair, "slice").orderBy("event_ts").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    buys = actions.select("*", *(step.over(so_far).alias(name) for name, step in steps.items())).where("behavior = 'buy'")
    return buys.join(before, [*pair, "slice"]).select(
        "buy_seq", *pair, F.col("event_ts").alias("buy_ts"), (F.col("views") + F.coalesce("old_views", F.lit(0))).alias("views"),
        F.least("first_view_ts", "old_first_view_ts").alias("first_view_ts"),
        *(F.greatest(name, f"old_{name}").alias(name) for name in ("last_view_ts", "last_cart_ts")))


PURCHASE_PATHS_SQL = """
WITH a AS (SELECT user_id, item_id, behavior, event_ts, min(event_seq) AS seq FROM behavior_events
           WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL)
SELECT b.seq AS buy_seq, b.user_id, b.item_id, b.event_ts AS buy_ts, count(*) FILTER (a.behavior = 'pv') AS views,
       min(a.event_ts) FILTER (a.behavior = 'pv') AS first_view_ts, max(a.event_ts) FILTER (a.behavior = 'pv') AS last_view_ts,
       max(a.event_ts) FILTER (a.behavior = 'cart') AS last_cart_ts
FROM a b LEFT JOIN a ON a.user_id = b.user_id AND a.item_id = b.item_id AND a.event_ts <= b.event_ts
WHERE b.behavior = 'buy' GROUP BY ALL
"""

#: What the report on active devices can be broken down by.
DIMENSIONS = ("os", "area", "channel", "version")


def active_devices_report(spark: SparkSession, root: str) -> DataFrame:
    """Devices that started the app per day, by every subset of system, area, channel and version; each counts once in a total."""
    parsed = F.col("_v")
    starts = with_parsed(app_logs(spark, root)).where(string_field(parsed, "logType") == "startup").select(
        F.to_date("received_ts").alias("day"), *(string_field(parsed, name).alias(name) for name in ("mid", *DIMENSIONS)))
    subsets = [chosen for n in range(len(DIMENSIONS) + 1) for chosen in combinations(DIMENSIONS, n)]
    views = [F.struct(F.lit(",".join(chosen)).alias("dims"), *((F.col(d) if d in chosen else F.lit(None).cast("string")).alias(d) for d in DIMENSIONS))
             for chosen in subsets]
    devices = starts.where("mid IS NOT NULL").distinct().select("day", "mid", F.explode(F.array(*views)).alias("view"))
    return devices.select("day", "view.*", "mid").distinct().groupBy("day", "dims", *DIMENSIONS).agg(F.count("*").alias("devices"))


ACTIVE_DEVICES_REPORT_SQL = """
WITH v AS (SELECT received_ts::DATE AS day, body FROM app_logs WHERE json_valid(body) AND json_type(body) = 'OBJECT'),
s AS (SELECT day, """ + ", ".join(f"CASE WHEN json_type(body, '$.{c}') = 'VARCHAR' THEN json_extract_string(body, '$.{c}') END AS {c}"
                                  for c in ("mid", "logType", *DIMENSIONS)) + """ FROM v)
SELECT day, concat_ws(',', CASE WHEN grouping(os) = 0 THEN 'os' END, CASE WHEN grouping(area) = 0 THEN 'area' END,
                      CASE WHEN grouping(channel) = 0 THEN 'channel' END, CASE WHEN grouping(version) = 0 THEN 'version' END) AS dims,
       os, area, channel, version, count(DISTINCT mid) AS devices
FROM s WHERE logType = 'startup' AND mid IS NOT NULL GROUP BY day, CUBE (os, area, channel, version)
"""


def activity_streaks(spark: SparkSession, root: str) -> DataFrame:
    """How many members came on how many days in a row at most, and their average age on their latest day."""
    days = load_activity_rows(spark, root).groupBy("user_id", "active_date").agg(F.max("age").alias("age"))
    place = F.row_number().over(Window.partitionBy("user_id").orderBy("active_date"))
    streaks = days.withColumn("start", F.date_sub("active_date", place)).groupBy("user_id", "start").agg(
        F.count("*").cast("int").alias("days"), F.max(F.struct("active_date", "age")).alias("latest"))
    members = streaks.groupBy("user_id").agg(F.max("days").alias("longest_streak"), F.max("latest")["age"].alias("age"))
    return members.groupBy("longest_streak").agg(F.count("*").alias("users"), F.avg("age").alias("avg_age"))


ACTIVITY_STREAKS_SQL = r"""
WITH p AS (SELECT string_split(line, ',') AS f FROM activity_lines),
d AS (SELECT f[2] AS u, f[1]::INT AS day, max(f[3]::INT) AS age FROM p
      WHERE len(f) = 3 AND regexp_full_match(f[1], '[0-9]+') AND TRY_CAST(f[1] AS INT) BETWEEN 1 AND 31 AND f[2] <> ''
        AND regexp_full_match(f[3], '[0-9]+') AND TRY_CAST(f[3] AS INT) IS NOT NULL GROUP BY ALL),
s AS (SELECT u, day - row_number() OVER (PARTITION BY u ORDER BY day) AS start FROM d),
n AS (SELECT u, count(*) AS days FROM s GROUP BY u, start),
l AS (SELECT u, max(days)::INT AS longest_streak FROM n GROUP BY u),
a AS (SELECT u, arg_max(age, day) AS age FROM d GROUP BY u)
SELECT longest_streak, count(*) AS users, avg(age) AS avg_age FROM l JOIN a USING (u) GROUP BY longest_streak
"""
