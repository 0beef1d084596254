"""Resumable multi-stage jobs."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import SparkSession

from guestkeep.sources import files

log = logging.getLogger(__name__)


def run_stages(
    spark: SparkSession,
    output_dir: str,
    settings: dict,
    stages: Mapping[str, Callable[[], Any]],
) -> None:
    """Run the stages in order, skipping those with a completion marker in ``output_dir``.

    Each marker stores the run's settings. A mismatch raises ``ValueError`` to avoid mixing results of different runs.
    """
    for name, run_stage in stages.items():
        marker_path = f"{output_dir}/_finished/{name}.json"
        if not files.exists(spark, marker_path):
            run_stage()
            files.publish_json(spark, marker_path, settings)
        elif (saved_settings := files.read_json(spark, marker_path)) != settings:
            raise ValueError(
                f"{output_dir} holds a run with other settings, {saved_settings}; choose another output folder"
            )
        else:
            log.info("Stage %s is already finished", name)
