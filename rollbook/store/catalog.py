"""Spark catalog namespaces, views and functions that expose the store to SQL users."""

from pyspark.sql import DataFrame, SparkSession

from rollbook.store.manifest import ALL_ROWS_PREDICATE, TableFiles


def quote_identifier(*parts: str) -> str:
    """Return a multipart SQL identifier with each part backtick-quoted and escaped."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in parts)


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a namespace if it does not exist."""
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)} LOCATION '{escaped_location}'"
    )


def create_view(spark: SparkSession, namespace: str, name: str, query: str) -> None:
    """Create or replace a view. Dependent views pick up the change; no data files are modified."""
    spark.sql(f"CREATE OR REPLACE VIEW {quote_identifier(namespace, name)} AS {query}")


def create_function(spark: SparkSession, name: str, definition: str) -> None:
    """Register a temporary SQL function. ``definition`` starts with the parameter list."""
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {quote_identifier(name)}{definition}"
    )


def build_alias_query(namespace: str, table_name: str) -> str:
    """Build the query for a view that aliases a table."""
    return f"SELECT * FROM {quote_identifier(namespace, table_name)}"


def read_published_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read a published table or view using its current definition."""
    return spark.table(quote_identifier(namespace, name))


def build_table_query(table: TableFiles, row_filter: str = ALL_ROWS_PREDICATE) -> str:
    """Build the SQL that selects a stored table's current rows matching ``row_filter``."""
    select_list = ", ".join(table.casts)
    id_column = quote_identifier(table.id)

    def build_folder_query(folder_index: int, folder: str, folder_filter: str) -> str:
        superseded_ids_query = " UNION ALL ".join(
            f"SELECT {id_column} FROM parquet.{quote_identifier(ids_path)}"
            for ids_path, affected_folder_count in table.revisions.items()
            if folder_index < affected_folder_count
        )
        anti_join_clause = (
            f" ANTI JOIN ({superseded_ids_query}) USING ({id_column})"
            if superseded_ids_query
            else ""
        )
        source = f"parquet.{quote_identifier(folder)}{anti_join_clause}"
        return f"SELECT {select_list} FROM {source} WHERE ({folder_filter}) AND ({row_filter})"

    return " UNION ALL ".join(
        build_folder_query(i, *entry) for i, entry in enumerate(table.folders.items())
    )
