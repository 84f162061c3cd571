"""A dominant attacker address is spread over tasks; all others are joined as they are."""

import pytest
from pyspark.sql import functions as F

from soclake.operators.joins import busy_keys, lookup_join


@pytest.fixture
def shuffled_joins(spark):
    names = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled", "spark.sql.shuffle.partitions")
    before = {n: spark.conf.get(n, None) for n in names}
    for n, v in zip(names, ("-1", "-1", "false", "40")):
        spark.conf.set(n, v)
    yield
    for n, v in before.items():
        spark.conf.set(n, v) if v is not None else spark.conf.unset(n)


def test_busy_address_is_spread(spark, shuffled_joins):
    ip = F.when(F.col("seq") % 3 == 0, "198.51.100.23").when(F.col("seq") % 50 != 1, F.concat(F.lit("100.64."), F.col("seq") % 5000))
    alerts = spark.range(60_000).select(F.col("id").alias("seq")).withColumn("ip", ip).repartition(6)
    intel = alerts.select("ip").distinct().where("ip is not null and ip <> '100.64.7'").withColumn("score", F.crc32("ip"))
    busy = busy_keys(alerts, "ip")
    assert list(busy) == ["198.51.100.23"] and busy["198.51.100.23"] >= 20

    def largest_task(joined) -> float:
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id().alias("task")).agg(F.count("*").alias("count"), F.max("score")).collect()]
        return max(sizes) / sorted(sizes)[len(sizes) // 2]

    spread, plain = (lookup_join(alerts, intel, "ip", "ip", "seq", b) for b in (busy, {}))
    assert largest_task(spread) < 3 < 10 < largest_task(plain)
    assert spread.count() == 60_000 and spread.exceptAll(plain.select(spread.columns)).isEmpty()
