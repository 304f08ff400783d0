"""One owner for the state of a stream.

Two queries on one checkpoint stop each other or fail, whether they run in one
session or in two applications.  So a job claims the state folder with a small
file on the storage that holds it, and keeps the file young while it runs.  Other
jobs wait until the claim is gone.  A claim that nobody has renewed for a
minute belongs to a job that died, and is taken over.
"""

from __future__ import annotations

import posixpath
import threading
import time
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

CLAIM = "_owner"


class ClaimFile:
    """The claim in one state folder, by way of Spark's own file system layer, so
    that it works wherever the state itself is stored."""

    def __init__(self, spark: SparkSession, root: str, settle: float = 0.3):
        jvm = spark._jvm
        self.name, self.settle = uuid.uuid4().hex, settle
        self.path = jvm.org.apache.hadoop.fs.Path(posixpath.join(root, CLAIM))
        self.fs = self.path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.io, self.missing = jvm.org.apache.commons.io.IOUtils, "FileNotFoundException"

    def holder(self) -> str | None:
        """Whose claim stands, if any."""
        try:
            stream = self.fs.open(self.path)
            try:
                return bytes(self.io.toByteArray(stream)).decode()
            finally:
                stream.close()
        except Exception as e:
            if self.missing not in str(e):
                raise
            return None

    def age(self) -> float:
        """Seconds since the claim was renewed; 0 when it is gone."""
        try:
            return time.time() - self.fs.getFileStatus(self.path).getModificationTime() / 1000
        except Exception as e:
            if self.missing not in str(e):
                raise
            return 0.0

    def write(self) -> None:
        stream = self.fs.create(self.path, True)
        stream.write(bytearray(self.name.encode()))
        stream.close()

    def take(self, stale: float) -> bool:
        """Claim the folder unless another job holds it.  Of two jobs that write
        at once the later one wins, so each looks again after a moment."""
        if self.holder() is not None and self.age() < stale:
            return False
        self.write()
        time.sleep(self.settle)
        return self.holder() == self.name

    def release(self) -> None:
        if self.holder() == self.name:
            self.fs.delete(self.path, False)


@contextmanager
def owned(spark: SparkSession, root: str, patience: float = 7200, stale: float = 60, poll: float = 0.5):
    """Hold the state folder ``root`` alone.  Waits for its present owner at most
    ``patience`` seconds."""
    claim, end = ClaimFile(spark, root), time.monotonic() + patience
    while not claim.take(stale):
        if time.monotonic() > end:
            raise TimeoutError(f"another job still holds the stream state in {root}")
        time.sleep(poll)
    done = threading.Event()

    def renew():
        while not done.wait(stale / 6):
            claim.write()

    keeper = threading.Thread(target=renew, daemon=True)
    keeper.start()
    try:
        yield
    finally:
        done.set()
        keeper.join()
        claim.release()
