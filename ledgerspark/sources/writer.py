"""One writer at a time for a stored table.

A writer first leaves a file in the table's ``_writers`` folder and then looks for those of others.
If there is one, it withdraws, so of two that start at once both may stop but never both write.
The file's time of change is kept current. A file that stays unchanged belongs to a writer that
died; it is passed over.
"""

from __future__ import annotations

import os
import socket
import threading
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SILENCE = 120.0  # seconds without a sign of life after which a writer counts as dead

_HELD: dict[str, int] = {}  # tables that threads of this process hold


class StoreBusy(RuntimeError):
    """Another run is writing to the table."""


def _alive(name: str, changed: float, silence: float) -> bool:
    _, host, process = name.split("@")
    gone = host == socket.gethostname() and os.path.exists("/proc/self") and not os.path.exists(f"/proc/{process}")
    return not gone and time.time() - changed < silence


@contextmanager
def only_writer(spark: SparkSession, path: str, silence: float = SILENCE) -> Iterator[None]:
    """Holds the table at ``path`` for writing; raises StoreBusy while another run does.

    A thread that holds the table may enter again.
    """
    if _HELD.get(path) == threading.get_ident():
        yield
        return
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    folder = Path(f"{path}/_writers")
    own = Path(folder, f"{uuid.uuid4().hex}@{socket.gethostname()}@{os.getpid()}")
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files.create(own).close()
    done = threading.Event()

    def show_life() -> None:
        while not done.wait(silence / 4):
            files.setTimes(own, int(time.time() * 1000), -1)

    signs = threading.Thread(target=show_life, daemon=True)
    try:
        others = [
            s.getPath().getName() for s in files.listStatus(folder)
            if s.getPath().getName() != own.getName() and _alive(s.getPath().getName(), s.getModificationTime() / 1000, silence)
        ]
        if others:
            raise StoreBusy(f"{path} is being written to by {others[0]}; one run at a time may write")
        signs.start()
        _HELD[path] = threading.get_ident()
        try:
            yield
        finally:
            del _HELD[path]
    finally:
        done.set()
        if signs.is_alive():
            signs.join()
        files.delete(own, False)
