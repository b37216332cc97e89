"""Named queries that check the inputs of the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flowfit.operators import quality as Q
from flowfit.plans.profiles import EXTERNAL_ZONES
from flowfit.sources.tables import components, od_history


def validate_od_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validate_od_history(od_history(spark, data_dir), EXTERNAL_ZONES)


def zone_gross_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.zone_gross_flows(od_history(spark, data_dir)).select(
        "zone", "age", "sex", "year", "inflow", "outflow", "net")


def validate_components_net(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.validate_components_net(components(spark, data_dir))


def reconcile_history_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.reconcile_history_components(components(spark, data_dir), od_history(spark, data_dir))
