"""Validate event changes and parse their payloads."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.logic import is_true
from rollbook.functions.payloads import is_json, json_kind, json_value
from rollbook.store import Store

# Payload keys for an event's type and origin.
EVENT_FIELDS = ("tipo", "origen")


def is_valid_change() -> Column:
    """Check whether a change is a delete, or an insert or update with a valid JSON payload."""
    op = F.col("op")
    return is_true(
        (op == "delete") | (op.isin("insert", "update") & is_json("payload"))
    )


def validate_event_payloads(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report whether each event change's payload is valid JSON and, if so, its JSON type."""
    changes = Store(spark, input_dir, store_dir).input("event_changes")
    json_type = F.when(F.col("is_json"), json_kind("payload"))
    # Deduplicate after parsing to avoid shuffling the payloads.
    validated = changes.withColumn("is_json", is_json("payload"))
    return validated.select("change_id", "is_json", json_type.alias("kind")).distinct()


def event_json_fields(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Extract the type and origin from every valid JSON payload."""
    changes = Store(spark, input_dir, store_dir).input("event_changes")
    fields = [json_value("payload", f"$.{key}").alias(key) for key in EVENT_FIELDS]
    return (
        changes.filter(is_json("payload"))
        .select("change_id", "event_id", *fields)
        .distinct()
    )
