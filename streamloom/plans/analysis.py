"""Reports that read meaning out of topic payloads: sensor series, alerts in context, payments and the
clicks before them, users who share devices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamloom.operators.components import connected_components
from streamloom.operators.records import distinct_records, select_topics
from streamloom.plans.archive import MEMBERS, payload_members
from streamloom.session import checkpointed, ship_package
from streamloom.sources.tables import read_table

HOUR = 3_600_000_000
MINUTE = 60_000_000

#: What payloads may start with before their first field: a byte-order mark, as ISO-8859-1 reads it, and spaces.
LEAD = r"^(?:\xEF\xBB\xBF)? *"
READING = LEAD + r"([A-Za-z0-9-]+),(-?[0-9]+(?:\.[0-9]+)?),([A-Za-z0-9-]+),"
LOG_LINE = LEAD + r"[A-Za-z0-9.:-]+ ([A-Za-z0-9.:-]+) ([A-Za-z0-9.:-]+)\[[0-9]+\]:"


def _records(spark: SparkSession, base_dir: str, topic: str, **columns: Column) -> DataFrame:
    """Each record of a topic once, with its time in microseconds and only the columns that are asked for."""
    log = read_table(spark, base_dir, "topic_log").where(F.col("topic") == topic)
    slim = log.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("t"), *[c.alias(n) for n, c in columns.items()])
    return distinct_records(slim).drop("topic")


def _field(pattern: str, group: int) -> Column:
    """A part of the payload, read byte by byte, so that malformed text after it does no harm; null without a match."""
    return F.nullif(F.regexp_extract(F.decode("value", "ISO-8859-1"), pattern, group), F.lit(""))


def sensor_hourly_series(spark: SparkSession, base_dir: str, topic: str = "sensor.readings") -> DataFrame:
    """Readings, mean and last value per sensor, unit and hour; a silent hour repeats the last value before it."""
    readings = _records(spark, base_dir, topic, sensor=_field(READING, 1), value=_field(READING, 2).cast("double"), unit=_field(READING, 3))
    hours = readings.where(F.col("sensor").isNotNull()).groupBy("sensor", "unit", F.floor(F.col("t") / HOUR).alias("k")).agg(
        F.count("*").alias("n"), F.avg("value").alias("mean"), F.max_by("value", F.struct("t", "partition", "offset")).alias("last_value"))
    following = F.lead("k").over(Window.partitionBy("sensor", "unit").orderBy("k"))  # one row for each hour
    filled = hours.withColumn("until", F.coalesce(following - 1, "k")).withColumn("hour", F.explode(F.sequence("k", "until")))
    heard = F.col("hour") == F.col("k")
    return filled.select("sensor", "unit", F.timestamp_micros(F.col("hour") * HOUR).alias("hour_start"),
                         F.when(heard, F.col("n")).otherwise(0).alias("n"), F.when(heard, F.col("mean")).alias("mean_value"), "last_value")


def alert_context(spark: SparkSession, base_dir: str, alerts: str = "ops.alerts", lines: str = "app.logs") -> DataFrame:
    """For each alert, the lines and errors that its service logged in the hour before it.

    Lines are counted per service and minute first.  An alert adds up the 59 whole minutes of its hour;
    single lines are compared only in the two minutes at the ends.
    """
    alert = _records(spark, base_dir, alerts, service=_field(LOG_LINE, 2)).withColumn("minute", F.floor(F.col("t") / MINUTE))
    error = F.upper(_field(LOG_LINE, 1)) == "ERROR"
    line = (_records(spark, base_dir, lines, service=_field(LOG_LINE, 2), error=error).where(F.col("service").isNotNull())
            .select("service", F.floor(F.col("t") / MINUTE).alias("slot"), F.col("t").alias("at"), "error"))
    per_minute = line.groupBy("service", "slot").agg(F.count("*").alias("n"), F.count_if("error").alias("e"))
    place = ["partition", "offset"]
    whole = alert.withColumn("slot", F.explode(F.sequence(F.col("minute") - 59, F.col("minute") - 1))).join(per_minute, ["service", "slot"])
    ends = (alert.withColumn("slot", F.explode(F.array(F.col("minute") - 60, "minute"))).join(line, ["service", "slot"])
            .where((F.col("at") >= F.col("t") - HOUR) & (F.col("at") < F.col("t")))
            .select(*place, F.lit(1).alias("n"), F.col("error").cast("int").alias("e")))
    sums = whole.select(*place, "n", "e").union(ends).groupBy(*place).agg(F.sum("n").alias("n"), F.sum("e").alias("e"))
    return alert.join(sums, place, "left").select(
        *place, F.timestamp_micros("t").alias("alert_at"), "service", F.coalesce("n", F.lit(0)).alias("n_lines"),
        F.coalesce("e", F.lit(0)).alias("n_errors"))


def payment_attribution(spark: SparkSession, base_dir: str, payments: str = "payments.tx", clicks: str = "web.clicks") -> DataFrame:
    """Each payment with the last click that its user made until then, however long ago.

    Clicks are looked up within the payment's day first, then among the last clicks of the days before,
    so that a very active user is spread over as many tasks as days.
    """
    ship_package(spark)

    def actions(topic: str) -> DataFrame:
        read = _records(spark, base_dir, topic, value=F.col("value")).where(F.octet_length("value") > 0)
        known = payload_members(read, f"partition int, offset long, t long, value binary, good boolean, {MEMBERS}")
        return known.where(F.col("good") & F.col("user").isNotNull()).select("user", "t", "partition", "offset", "amount", "action")

    click = F.struct("t", "partition", "offset", "action")
    rows = actions(payments).withColumn("click", F.lit(None)).unionByName(actions(clicks).withColumn("click", click)).withColumn(
        "day", F.floor(F.col("t") / (24 * HOUR)))
    paid = F.col("click").isNull()
    today = Window.partitionBy("user", "day").orderBy("t", paid).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("user").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row for each day
    days = rows.groupBy("user", "day").agg(F.max("click").alias("newest")).select("user", "day", F.max("newest").over(before).alias("earlier"))
    found = rows.withColumn("own", F.max("click").over(today)).where(paid).join(days, ["user", "day"]).withColumn(
        "last", F.coalesce("own", "earlier"))
    return found.select("partition", "offset", "user", "amount", F.timestamp_micros("t").alias("paid_at"),
                        F.timestamp_micros("last.t").alias("click_at"), F.col("last.action").alias("click_action"))


def linked_users(spark: SparkSession, base_dir: str, topics=("web.clicks", "mobile.events")) -> DataFrame:
    """Groups of users connected through devices that they share, named after their first user, with users and devices counted.

    Each device ties its users to the first of them, so a device with many users gives one link for each, not all pairs.
    """
    ship_package(spark)
    log = select_topics(read_table(spark, base_dir, "topic_log"), topics).where(F.col("key").isNotNull() & (F.octet_length("value") > 0))
    known = payload_members(log.select("key", "value"), f"key binary, value binary, good boolean, {MEMBERS}")
    # copies of a record give the same tie, so they need no removal of their own
    ties = checkpointed(known.where(F.col("good") & F.col("user").isNotNull()).select("key", "user").distinct())
    devices = ties.groupBy("key").agg(F.min("user").alias("first"))
    groups = connected_components(ties.join(devices, "key").select(F.col("user").alias("a"), F.col("first").alias("b")))
    users = ties.select("user").distinct().join(groups.withColumnRenamed("node", "user"), "user", "left").select(
        "user", F.coalesce("component", "user").alias("group_id"))
    n_devices = (devices.groupBy(F.col("first").alias("user")).agg(F.count("*").alias("n")).join(users, "user")
                 .groupBy("group_id").agg(F.sum("n").alias("n_devices")))
    n_users = users.groupBy("group_id").agg(F.count("*").alias("n_users"))
    return users.join(n_users.join(n_devices, "group_id"), "group_id").select("user", "group_id", "n_users", "n_devices")
