"""Effective read permissions and permission history.

A permission is scoped to a database, a schema or a single object. Role members inherit it at any
nesting depth. A denial at any scope overrides every grant, and a revoke clears only the entry
at its own scope.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.graphs import shortest_paths
from rollbook.operators.joins import join_many_to_many, semi_join, anti_join
from rollbook.operators.ordering import latest_per_group, with_next_row
from rollbook.plans.security.log import DATABASE_COLUMN, OBJECT_KEY, records
from rollbook.plans.security.objects import (
    INLINE_FUNCTION,
    SYNONYM,
    VIEW,
    build_object_catalog,
    qualified_name,
    find_table_dependents,
)
from rollbook.sources.scratch import materialize
from rollbook.store import Store

PERMISSION_KEY = [DATABASE_COLUMN, "grantee", "schema_name", "object_name"]

_PERMISSION_ACTIONS = ["GRANT", "DENY", "REVOKE"]
_MEMBERSHIP_ACTIONS = ["ADD_MEMBER", "DROP_MEMBER"]


def resolve_role_members(audit_log: DataFrame) -> DataFrame:
    """Return every direct or transitive ``member`` of each role, with the minimum hop count."""
    changes = records(audit_log, _MEMBERSHIP_ACTIONS, ["grantee", "role_name"])
    latest = latest_per_group(
        changes, [DATABASE_COLUMN, "role_name", "grantee"], ["record_id"], ["action"]
    )
    direct_members = latest.filter(F.col("action") == "ADD_MEMBER")
    edges = direct_members.withColumnsRenamed(
        {"role_name": "source", "grantee": "target"}
    )
    members = shortest_paths(edges, [DATABASE_COLUMN])
    return members.withColumnsRenamed({"source": "role_name", "target": "member"})


def get_active_permissions(audit_log: DataFrame) -> DataFrame:
    """Return the grants and denials that have not been superseded or revoked."""
    entries = records(audit_log, _PERMISSION_ACTIONS, ["grantee"])
    # A record with no schema is database-scoped, so its object name is ignored.
    scoped = entries.withColumn(
        "object_name", F.when(F.col("schema_name").isNotNull(), F.col("object_name"))
    )
    latest = latest_per_group(scoped, PERMISSION_KEY, ["record_id"], ["action"])
    return latest.filter(F.col("action") != "REVOKE").drop("record_id")


def aggregate_grantee_permissions(audit_log: DataFrame) -> DataFrame:
    """Aggregate direct and role-inherited permissions by grantee and ``scope``."""
    direct = get_active_permissions(audit_log)
    role_permissions = direct.withColumnRenamed("grantee", "role_name")
    inherited = join_many_to_many(
        role_permissions,
        resolve_role_members(audit_log),
        [DATABASE_COLUMN, "role_name"],
    )
    return (
        direct.unionByName(
            inherited.withColumnRenamed("member", "grantee").select(*direct.columns)
        )
        .groupBy(
            DATABASE_COLUMN,
            "grantee",
            F.struct("schema_name", "object_name").alias("scope"),
        )
        .agg(
            F.bool_or(F.col("action") == "GRANT").alias("granted"),
            F.bool_and(F.col("action") == "GRANT").alias("allowed"),
        )
    )


def resolve_permissions(
    audit_log: DataFrame, scope_permissions: DataFrame
) -> DataFrame:
    """Expand scoped permissions into ``granted`` and ``allowed`` flags per grantee and object."""
    object_scope = F.struct("schema_name", "object_name")
    null_name = F.lit(None).cast("string")
    schema_scope = object_scope.withField("object_name", null_name)
    scopes = F.array(
        object_scope, schema_scope, schema_scope.withField("schema_name", null_name)
    )
    objects = (
        records(audit_log, ["CREATE"], ["schema_name", "object_name"])
        .select(*OBJECT_KEY)
        .distinct()
    )
    objects_by_scope = objects.withColumn("scope", F.explode(scopes))
    return (
        join_many_to_many(
            scope_permissions, objects_by_scope, [DATABASE_COLUMN, "scope"]
        )
        .groupBy(*PERMISSION_KEY)
        .agg(
            F.bool_or("granted").alias("granted"),
            F.bool_and("allowed").alias("allowed"),
        )
    )


def effective_permissions(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report who may read which object once roles, scopes, denials and revokes are resolved."""
    audit_log = Store(spark, input_dir, store_dir).input("audit_log")
    return resolve_permissions(audit_log, aggregate_grantee_permissions(audit_log))


def nested_role_members(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List every role's members, including indirect members of nested roles."""
    return resolve_role_members(Store(spark, input_dir, store_dir).input("audit_log"))


def permission_history(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report who issued each grant or denial, and the record and principal that ended it."""
    audit_log = Store(spark, input_dir, store_dir).input("audit_log")
    entries = records(audit_log, _PERMISSION_ACTIONS, ["grantee"])
    entries = entries.select(
        "record_id", *PERMISSION_KEY, "action", "principal"
    ).distinct()
    entries_with_next = with_next_row(
        entries, PERMISSION_KEY, ["record_id"], ["action", "principal"]
    )
    return entries_with_next.filter(F.col("action") != "REVOKE").select(
        "record_id",
        DATABASE_COLUMN,
        "grantee",
        "action",
        F.col("principal").alias("set_by"),
        F.col("next.record_id").alias("ended_by_record"),
        F.col("next.action").alias("ended_by_action"),
        F.col("next.principal").alias("ended_by"),
    )


def denied_tables_behind_views(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the tables that a user is denied but can still read through a view.

    A view exposes its underlying tables without a second permission check, including through other
    views, synonyms and inline functions. Procedures and triggers do not. A user is any grantee
    that never appears as a role in the audit log. Returns one row per user, denied table and
    readable view, with the number of ``hops`` from the view to the table.
    """
    audit_log = Store(spark, input_dir, store_dir).input("audit_log")
    objects = materialize(build_object_catalog(audit_log))
    passthrough_objects = objects.filter(
        F.col("object_type").isin(VIEW, SYNONYM, INLINE_FUNCTION)
    )
    views = objects.filter(F.col("object_type") == VIEW).withColumn(
        "view_name", qualified_name()
    )
    view_lineage = find_table_dependents(
        objects, passthrough_objects
    ).withColumnRenamed("dependent", "view_name")
    view_lineage = semi_join(view_lineage, views, [DATABASE_COLUMN, "view_name"])

    roles = records(audit_log, _MEMBERSHIP_ACTIONS, ["role_name"])
    roles = roles.select(DATABASE_COLUMN, F.col("role_name").alias("grantee"))
    user_scopes = materialize(
        anti_join(
            aggregate_grantee_permissions(audit_log),
            roles,
            [DATABASE_COLUMN, "grantee"],
        )
    )
    # Keep only users with a denial to limit the fan-out when scopes are expanded to objects.
    user_scopes = semi_join(
        user_scopes, user_scopes.filter(~F.col("allowed")), [DATABASE_COLUMN, "grantee"]
    )
    permissions = resolve_permissions(audit_log, user_scopes).select(
        DATABASE_COLUMN,
        F.col("grantee").alias("user_name"),
        qualified_name().alias("name"),
        "allowed",
    )
    permissions = materialize(permissions)
    readable = permissions.filter("allowed").withColumnRenamed("name", "view_name")
    denied = permissions.filter(~F.col("allowed")).withColumnRenamed(
        "name", "table_name"
    )

    # Pre-filter both sides by the denials before the many-to-many join of views to their readers.
    readable = semi_join(readable, denied, [DATABASE_COLUMN, "user_name"])
    view_lineage = semi_join(view_lineage, denied, [DATABASE_COLUMN, "table_name"])
    reachable = join_many_to_many(
        view_lineage, readable, [DATABASE_COLUMN, "view_name"]
    )
    exposed = semi_join(reachable, denied, [DATABASE_COLUMN, "user_name", "table_name"])
    return exposed.select(
        DATABASE_COLUMN, "user_name", "table_name", "view_name", "hops"
    )
