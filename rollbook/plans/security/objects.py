"""Database object catalog and dependency analysis."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.text import folded
from rollbook.operators.counts import count_by
from rollbook.operators.graphs import shortest_paths
from rollbook.operators.joins import semi_join
from rollbook.operators.ordering import latest_per_group, rank_in_group
from rollbook.plans.security.log import DATABASE_COLUMN, OBJECT_KEY, records
from rollbook.sources.scratch import materialize
from rollbook.store import Store

# Object type codes used in the audit log.
TABLE = "U"
VIEW = "V"
INLINE_FUNCTION = "IF"
SYNONYM = "SN"


def qualified_name() -> Column:
    """Return the schema-qualified name by which other objects reference an object."""
    return F.concat("schema_name", F.lit("."), "object_name")


def build_object_catalog(audit_log: DataFrame) -> DataFrame:
    """Return each object's ``object_type`` and normalized ``refers_to`` from its latest CREATE."""
    create_records = records(audit_log, ["CREATE"], ["schema_name", "object_name"])
    objects = latest_per_group(
        create_records, OBJECT_KEY, ["record_id"], ["object_type", "refers_to"]
    )
    return objects.withColumn("refers_to", F.transform("refers_to", folded)).drop(
        "record_id"
    )


def find_table_dependents(objects: DataFrame, through: DataFrame) -> DataFrame:
    """Return every transitive ``dependent`` of each table, traversing only ``through`` objects."""
    edges = through.select(
        DATABASE_COLUMN,
        F.explode("refers_to").alias("source"),
        qualified_name().alias("target"),
    )
    # The traversal only visits existing objects, so dangling references need no explicit filter.
    tables = objects.filter(F.col("object_type") == TABLE).withColumn(
        "source", qualified_name()
    )
    paths = shortest_paths(edges, [DATABASE_COLUMN], origins=tables)
    return paths.withColumnsRenamed({"source": "table_name", "target": "dependent"})


def object_inventory(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count each database's objects by schema and type, with each row's sort ``position``."""
    objects = build_object_catalog(
        Store(spark, input_dir, store_dir).input("audit_log")
    )
    sort_columns = ["schema_name", "object_type"]
    counts = count_by(objects, [DATABASE_COLUMN, *sort_columns])
    return rank_in_group(
        counts, [DATABASE_COLUMN], sort_columns, "position", "rows"
    ).drop("rows")


def object_dependents(
    spark: SparkSession,
    input_dir: str,
    store_dir: str | None = None,
    *,
    target: str = "academic.enrolments",
) -> DataFrame:
    """List the objects that directly reference ``target``, in each database where it exists."""
    objects = build_object_catalog(
        Store(spark, input_dir, store_dir).input("audit_log")
    )
    target_name = folded(F.lit(target))
    referencing = objects.filter(F.array_contains("refers_to", target_name))
    dependents = semi_join(
        referencing, objects.filter(qualified_name() == target_name), [DATABASE_COLUMN]
    )
    return dependents.select(*OBJECT_KEY, "object_type")


def object_impact(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """For every table, list the downstream objects a change could break and their hop counts."""
    objects = materialize(
        build_object_catalog(Store(spark, input_dir, store_dir).input("audit_log"))
    )
    return find_table_dependents(objects, through=objects)
