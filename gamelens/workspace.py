"""Where jobs keep outputs, stream checkpoints and lineage cuts.

On a cluster every job writes under the shared folder named by the session's
``spark.checkpoint.dir``.  The folder is read from the session, never invented:
only a local-mode session without the setting gets a private scratch folder
(which is then also registered as the checkpoint folder).
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of this session.

    Raises on a cluster session without ``spark.checkpoint.dir``: outputs written to a
    machine-local folder there would be lost with the executor that wrote them.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    try:
        context = spark.sparkContext
    except Exception:
        context = None
    if not root and context is not None:
        root = context.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = (context.master if context is not None else "") or ""
    if context is None or not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set; set it to a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="gamelens-")
    context.setCheckpointDir(root)
    try:
        spark.conf.set(CHECKPOINT_KEY, root)
    except Exception:
        return context.getCheckpointDir() or root
    return root


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for ``job`` run over ``source``.

    The same job over the same input always gets the same folder, so a rerun replaces
    its earlier output and a restarted stream resumes from its saved progress.
    """
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/gamelens/{job}/{tag}"
