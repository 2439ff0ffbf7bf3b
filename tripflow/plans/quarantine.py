"""Quarantine rows that fail the quality rules so that they can be fixed at the source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.rules import failed_rules
from tripflow.operators.cleaning import enrich, to_silver
from tripflow.schemas import SILVER_DESCRIPTION
from tripflow.sources.tables import Store, Table


def get_rejected_rows(raw_df: DataFrame) -> DataFrame:
    """Return invalid rows with their original values and a `failed_rules` column listing the rules each fails."""
    enriched_df = enrich(raw_df.withColumn("_delivered", F.struct("*")))
    return enriched_df.select(
        "_delivered.*", failed_rules().alias("failed_rules")
    ).filter(F.col("failed_rules") != "")


def split_by_validity(raw_df: DataFrame, store: Store) -> tuple[Table, Table]:
    """Write valid rows to the silver table and invalid rows to the quarantine table, and return both tables."""
    silver = store.table("trips", SILVER_DESCRIPTION)
    quarantine = store.table(
        "rejected_trips", "Raw rows that break a quality rule, with the rules' names."
    )
    silver.overwrite(to_silver(raw_df))
    quarantine.overwrite(get_rejected_rows(raw_df))
    return silver, quarantine
