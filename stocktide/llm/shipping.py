"""Distribute the library to executors so that Python-based operators work without installing it on the cluster."""

from __future__ import annotations

import io
import zipfile
from pathlib import Path
from threading import Lock

from pyspark.sql import SparkSession

from stocktide.sources.scratch import shared_folder

_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_lock = Lock()
_shipped_app_ids: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Zip the sources into the shared folder and add them to the executors' Python path, once per application.

    Call this before passing a Python function to Spark, which captures the path at that point.
    """
    app_id = spark.sparkContext.applicationId
    with _lock:
        if app_id in _shipped_app_ids:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(
            buffer, "w", zipfile.ZIP_DEFLATED, strict_timestamps=False
        ) as archive:
            for source in _PACKAGE_DIR.rglob("*.py"):
                archive.write(source, source.relative_to(_PACKAGE_DIR.parent))
        archive_path = shared_folder(spark) / f"{_PACKAGE_DIR.name}-{app_id}.zip"
        archive_path.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(
            archive_path.file_system.makeQualified(archive_path.hadoop_path)
            .toUri()
            .toString()
        )
        _shipped_app_ids.add(app_id)
