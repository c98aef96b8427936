"""Machine learning queries that infer missing data."""

from pyspark.sql import DataFrame, SparkSession

from gridfence.models.ownership import suggest_groups
from gridfence.models.retries import retry_chances
from gridfence.models.surface import (
    fit_surface,
    predict_unanswered_positions,
    build_training_examples,
)
from gridfence.models.work_areas import work_areas
from gridfence.sources.inputs import read_hierarchy, read_input
from gridfence.sources.warehouse import Warehouse


def learn_converter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on lookup service responses and predict positions for the pairs it never resolved."""
    examples = build_training_examples(read_input(spark, data_dir, "lookup_replies"))
    model, _ = fit_surface(examples)
    model.save(Warehouse.in_scratch(spark, data_dir))
    return predict_unanswered_positions(
        read_input(spark, data_dir, "captures"), examples, model
    )


def learn_work_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster capture coordinates into 20 work areas, as candidates for new geofences."""
    return work_areas(read_input(spark, data_dir, "captures"))


def learn_device_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each device's group so that orphaned captures can be included in reports."""
    return suggest_groups(*read_hierarchy(spark, data_dir))


def learn_retry_success(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict, for each failed lookup, the probability that the next request for its pair succeeds."""
    return retry_chances(read_input(spark, data_dir, "lookup_replies"))
