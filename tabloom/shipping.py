"""Distribute this package to executors so Python tasks can import it without installing it."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from tabloom.sources.storage import get_scratch_location

_PACKAGE_DIR = Path(__file__).parent
_shipped_app_ids: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Zip the package's modules and distribute them to all executors, once per application."""
    sc = spark.sparkContext
    with _lock:
        # If the package is not a directory, it was already shipped as an archive via --py-files.
        if sc.applicationId in _shipped_app_ids or not _PACKAGE_DIR.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for module_path in _PACKAGE_DIR.rglob("*.py"):
                entry_name = module_path.relative_to(_PACKAGE_DIR.parent).as_posix()
                archive.writestr(entry_name, module_path.read_bytes())
        zip_location = (
            get_scratch_location(spark, "code")
            / f"{_PACKAGE_DIR.name}-{uuid.uuid4().hex}.zip"
        )
        zip_location.write_bytes(zip_buffer.getvalue())
        sc.addPyFile(zip_location.path)
        _shipped_app_ids.add(sc.applicationId)
