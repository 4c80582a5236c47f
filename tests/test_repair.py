"""Repairs of warehouses that hold rows twice."""

import pytest
from pyspark.sql import functions as F

from forgeline.plans import repair
from forgeline.plans.load import fresh_warehouse
from tests.oracle import assert_matches, sql_text


@pytest.mark.parametrize("name", ["repeated_fact_removal", "anomaly_log_repair"])
def test_repairs_match_sql(spark, medium_dir, odd_dir, name):
    for folder in (medium_dir, odd_dir):
        assert_matches(getattr(repair, name)(spark, folder), folder, sql_text(name))


def rows(df, *without):
    return sorted(map(repr, df.drop(*without).collect()))


def test_repeated_facts_go_once_and_the_log_follows(spark, small_dir):
    warehouse = fresh_warehouse(spark, small_dir, with_log=True)
    facts, log = warehouse.read("fact_production"), warehouse.read("production_anomalies")
    # A third of all facts becomes copies of one fact, with other letter case.
    copy = facts.orderBy("production_id").limit(1).withColumn("engine_id", F.upper("engine_id")).drop("production_id")
    copies = spark.range(10_000_000, 10_000_400).withColumnRenamed("id", "production_id").crossJoin(copy)
    warehouse.commit(appends={"fact_production": [warehouse.write_segment("fact_production", copies.select(*facts.columns))]})
    before = warehouse.read("fact_production").count()
    removed = repair.remove_repeated_facts(warehouse)
    after, relinked = warehouse.read("fact_production"), warehouse.read("production_anomalies")
    assert before == after.count() + removed.count() and removed.where("production_id >= 10000000").count() == 400
    assert after.select(F.lower("engine_id"), *after.columns[2:]).distinct().count() == after.count()
    assert rows(relinked, "production_id") == rows(log, "production_id")
    assert relinked.join(removed, "production_id").isEmpty()
    version = warehouse.version()
    assert repair.remove_repeated_facts(warehouse).isEmpty() and warehouse.version() == version


def test_removed_log_rows_are_kept_apart(spark, small_dir):
    warehouse = fresh_warehouse(spark, small_dir, with_log=True)
    log = warehouse.read("production_anomalies")
    removed = repair.repair_anomaly_log(warehouse)
    kept, apart = warehouse.read("production_anomalies"), warehouse.read(repair.REMOVED_ANOMALIES)
    assert removed.count() and rows(kept.unionByName(apart.select(*kept.columns))) == rows(log)
    assert kept.join(warehouse.read("fact_production"), "production_id", "left_anti").isEmpty()
    assert repair.repair_anomaly_log(warehouse).isEmpty()


def test_a_stop_before_publication_changes_nothing(spark, small_dir, monkeypatch):
    warehouse = fresh_warehouse(spark, small_dir, with_log=True)
    facts, log = rows(warehouse.read("fact_production")), rows(warehouse.read("production_anomalies"))

    def stop(**tables):
        raise RuntimeError("stopped")

    monkeypatch.setattr(warehouse, "commit", stop)
    for job in (repair.remove_repeated_facts, repair.repair_anomaly_log):
        with pytest.raises(RuntimeError, match="stopped"):
            job(warehouse)
    assert rows(warehouse.read("fact_production")) == facts and rows(warehouse.read("production_anomalies")) == log
