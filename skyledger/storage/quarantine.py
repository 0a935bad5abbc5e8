"""Quarantine storage for rejected rows."""

from pyspark.sql import DataFrame

from skyledger.storage.plain import publish


def quarantine_path(output_dir: str, table_name: str) -> str:
    """Return the path of the named quarantine table."""
    return f"{output_dir}/quarantine/{table_name}"


def write_quarantine(
    rejected_df: DataFrame, output_dir: str, table_name: str
) -> DataFrame:
    """Overwrite the named quarantine table with ``rejected_df`` and read it back.

    Each task produces only a few rejected rows, so they are rebalanced to avoid small files.
    """
    return publish(
        rejected_df.hint("rebalance"), quarantine_path(output_dir, table_name)
    )
