"""Where jobs keep the files they write for themselves.

Jobs that need a scratch table, a streaming checkpoint or an output folder of
their own put it under the shared folder the cluster names in
``spark.checkpoint.dir``, never on a machine-local path. The setting is read
from the session. Only a session running in local mode with no setting gets
a folder of its own under the machine's temporary directory, since there the
machine is the whole cluster; any other session without the setting is an
error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, with Spark's checkpointing pointed at it."""
    sc = spark.sparkContext
    root = spark.conf.get(CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"{CONF} is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="ledgerforge-")
        try:
            spark.conf.set(CONF, root)
        except AnalysisException:
            # core settings can be read-only at runtime; the context's checkpoint folder,
            # set below, then carries the choice for later calls
            pass
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, not yet existing folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/ledgerforge/{purpose}-{uuid.uuid4().hex}"
