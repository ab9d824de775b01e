"""Normalising the student table: languages, social handles and surnames."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.functions.text import WORDS_SQL, folded
from rollbook.operators.checks import reject_where
from rollbook.operators.normalisation import split_multivalued
from rollbook.schema.definition import Field
from rollbook.schema.university import STUDENT_HANDLES, STUDENT_LANGUAGES
from rollbook.store import Store
from rollbook.store.migration import Migration

_SURNAME_SQL = {
    "paternal": f"get({WORDS_SQL}, 0)",
    "maternal": f"nullif(array_join(slice({WORDS_SQL}, 2, length({{0}})), ' '), '')",
}


def _overwrite_side_table(
    store: Store, job: str, name: str, entries: DataFrame
) -> DataFrame:
    """Overwrite a side table and its quarantine, and return the valid entries."""
    is_valid = F.col("reason").isNull()
    extra_columns = entries.drop(*store.definition(name).columns).columns
    with store.change(job) as change:
        change.forget(name, f"{name}_quarantine")
        write_future = change.sort_out(
            entries, is_valid, name, f"{name}_quarantine", extra_columns
        )
    return write_future.result().filter(is_valid)


def split_student_languages(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Explode each student's list of languages into ``student_languages``, one row per language.

    The first occurrence of each language is kept, with the occurrence count in ``mentions``.
    Duplicates and invalid entries are quarantined.
    """
    store = Store(spark, input_dir, store_dir)
    entries = split_multivalued(store.table("students"), "languages", STUDENT_LANGUAGES)
    # Window partitions stay small: each holds entries from one list, which fit in a single row.
    dedup_window = Window.partitionBy("student_id", folded("language"), "reason")
    entries = entries.withColumns(
        {
            "mentions": F.count("*").over(dedup_window),
            "first_place": F.min("place").over(dedup_window),
        }
    )
    entries = reject_where(
        entries, "repeat", F.col("place") > F.col("first_place")
    ).drop("first_place")
    valid_df = _overwrite_side_table(
        store, "split_student_languages", STUDENT_LANGUAGES.name, entries
    )
    return valid_df.select(*STUDENT_LANGUAGES.columns, "mentions")


def split_student_handles(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Explode social handles into the keyless ``student_handles``, quarantining overlong ones."""
    store = Store(spark, input_dir, store_dir)
    students = store.table("students").withColumn("handles", F.array_compact("handles"))
    entries = split_multivalued(students, "handles", STUDENT_HANDLES)
    valid_df = _overwrite_side_table(
        store, "split_student_handles", STUDENT_HANDLES.name, entries
    )
    return valid_df.select(*STUDENT_HANDLES.columns)


def split_surnames(
    spark: SparkSession, input_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split each surname field into its first word, ``paternal``, and the rest, ``maternal``.

    Both are added to ``students`` as computed columns, so admissions and edits keep them current.
    Returns them with an upper-case ``display_name``.
    """
    store = Store(spark, input_dir, store_dir)
    with store.change("split_surnames") as change:
        migration = Migration(change, "students")
        for name, sql in _SURNAME_SQL.items():
            migration.add_column(
                Field(name, "string", computed=sql, inputs=("last_name",))
            )
        students = migration.save()
    return students.select(
        "student_id", *_SURNAME_SQL, F.upper("full_name").alias("display_name")
    )
