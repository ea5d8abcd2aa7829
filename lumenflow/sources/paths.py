"""Where jobs put the folders they write.

Jobs that write tables, snapshots or streaming checkpoints place them below
the shared folder the cluster names in ``spark.checkpoint.dir``, in a fresh
sub-folder per run, so nothing a job reads is ever overwritten.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder configured as ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write need a shared folder "
            "visible to every executor")
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder for one run of ``job``."""
    return f"{shared_root(spark)}/lumenflow/{job}/{uuid.uuid4().hex}"
