"""Restartable end-to-end job from a raw export to the warehouse's daily view."""

import logging

from pyspark.sql import DataFrame

from stoplake.cleaning.raw import DEFAULT_CONFIG, CleanConfig, clean
from stoplake.jobs.load import load_warehouse
from stoplake.sources import files
from stoplake.sources.datasets import write_csv
from stoplake.sources.warehouse import Warehouse, validate_load_id

log = logging.getLogger(__name__)


def load_raw_to_warehouse(
    raw_df: DataFrame,
    handoff_folder: str,
    warehouse: Warehouse,
    load_id: str,
    config: CleanConfig = DEFAULT_CONFIG,
) -> DataFrame:
    """Clean an export, write the handoff CSV, load and verify it, and return the daily summary view.

    ``load_id`` identifies the export and makes the job idempotent: a rerun with the same id reuses a completed handoff
    and replaces any rows already stored for that load, so no row is lost or duplicated.
    """
    spark = warehouse.spark
    handoff_path = f"{handoff_folder}/{validate_load_id(load_id)}"
    success_marker = f"{handoff_path}.finished"
    if files.exists(spark, success_marker):
        log.info("Reusing the finished hand-over at %s", handoff_path)
    else:
        write_csv(clean(raw_df, config), handoff_path)
        files.write_text_file(spark, success_marker, "")
    load_warehouse(handoff_path, warehouse, load_id)
    return spark.table(warehouse.daily_view)
