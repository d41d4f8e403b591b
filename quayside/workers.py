"""Distribute the library so that a session's Python workers can import it."""

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

from quayside.storage.folders import OwnedFolder, get_shared_folder

_supplied: set[str] = set()
_lock = threading.Lock()


def distribute_package(spark: SparkSession) -> None:
    """Zip the package and ship it to the executors once per application, like ``--py-files``.

    Does nothing if the package was imported from an archive, as it was already shipped that way.
    """
    sc = spark.sparkContext
    package_dir = Path(__file__).parent
    with _lock:
        if sc.applicationId in _supplied or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        folder = OwnedFolder(get_shared_folder(spark), "library").make()
        folder.publish_bytes(f"{folder.name}.zip", buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/{folder.name}.zip")
        _supplied.add(sc.applicationId)
