"""Schema migrations for a store that already contains data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.operators.checks import flag_violations
from rollbook.operators.joins import union_all
from rollbook.schema.constraints import Check, NotNull
from rollbook.schema.definition import Counter, Field
from rollbook.schema.university import FEED_TABLES, UPGRADE_RULES
from rollbook.sources.inputs import create_dataframe
from rollbook.store import Store
from rollbook.store.migration import Migration

_RULE_RESULT_SCHEMA = (
    "rule string, rows_checked bigint, violations bigint, applied boolean"
)


def _find_violations(store: Store, rule: str) -> DataFrame:
    """Return the rows that violate an upgrade rule, as JSON so that all rules share one schema."""
    name, constraints = UPGRADE_RULES[rule]
    df = flag_violations(store.table(name), constraints, store.table, "_offends")
    df = df.filter("_offends").drop("_offends")
    return (df.distinct() if name in FEED_TABLES else df).select(
        F.lit(rule).alias("rule"),
        F.lit(name).alias("table_name"),
        F.to_json(F.struct("*")).alias("row"),
    )


def _count_rows(store: Store, table_names: set[str]) -> dict[str, int]:
    """Return the row count of each non-empty table. Feed tables are deduplicated by id."""

    def tag_rows(name: str) -> DataFrame:
        df = store.table(name)
        deduplicated = (
            df.select(FEED_TABLES[name].id).distinct() if name in FEED_TABLES else df
        )
        return deduplicated.select(F.lit(name).alias("name"))

    return dict(
        union_all(map(tag_rows, sorted(table_names))).groupBy("name").count().collect()
    )


def upgrade_records_schema(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Validate the stored rows against each rule of the full schema and apply the rules that pass.

    Only passing rules are added to the saved definitions. Rows that violate the others are written
    to ``upgrade_offenders``. No data rows are modified. Returns one row per rule.
    """
    store = Store(spark, input_dir, store_dir)
    definitions = {name: store.definition(name) for name, _ in UPGRADE_RULES.values()}
    with store.change("upgrade_records_schema") as change:
        row_counts = change.start(lambda: _count_rows(store, set(definitions)))
        violations = union_all(_find_violations(store, rule) for rule in UPGRADE_RULES)
        violations = change.replace("upgrade_offenders", violations).result()
        violation_counts = dict(violations.groupBy("rule").count().collect())
        for rule, (name, constraints) in UPGRADE_RULES.items():
            if rule not in violation_counts:
                definitions[name] = definitions[name].with_constraints(*constraints)
        for definition in definitions.values():
            change.define(definition)
        rule_results = [
            (
                rule,
                row_counts.result().get(name, 0),
                violation_counts.get(rule, 0),
                rule not in violation_counts,
            )
            for rule, (name, _) in UPGRADE_RULES.items()
        ]
        change.replace(
            "upgrade_verdicts",
            create_dataframe(spark, rule_results, _RULE_RESULT_SCHEMA).coalesce(1),
        )
    return store.table("upgrade_verdicts")


def migrate_course_columns(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rename the courses' ``credits`` column, and add an exam code and optional extra credits.

    The credit check moves to ``credits_ects``; ``breaks_check`` flags the courses that violate it.
    The migration is idempotent. Courses added later get the next exam code in the sequence and the
    default extra credits.
    """
    store = Store(spark, input_dir, store_dir)
    name = "courses"
    if "exam_code" not in store.definition(name).columns:
        with store.change("migrate_course_columns") as change:
            migration = Migration(change, name)
            migration.rename_column("credits", "credits_ects")
            migration.add_column(
                Field("exam_code", "bigint", counter=Counter("exam_code", 1000))
            )
            migration.add_column(Field("extra_credits", "smallint", default="0"))
            migration.save(NotNull("exam_code"))
    violates_check = store.definition(name).breaks(Check).alias("breaks_check")
    return store.table(name).select(
        "course_id",
        "credits_ects",
        violates_check,
        "course_code",
        "exam_code",
        "extra_credits",
    )
