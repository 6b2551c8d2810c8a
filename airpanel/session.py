"""Where jobs keep their durable working files.

Checkpoints, streaming progress and job outputs without an explicit path go
below the session's ``spark.checkpoint.dir``, the shared folder a cluster names
for reliable storage. A job never falls back to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises when the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make DataFrame.checkpoint() use the configured folder and return it."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """A fresh, never reused folder for one run of a job below the checkpoint root."""
    return f"{checkpoint_root(spark)}/airpanel/{name}/{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the checkpoint root and read back.

    Steps that read a table several times so work it out once. Its columns are kept compressed, and its size is
    known when later joins are planned, so a small table is sent to the rows instead of the rows being moved.
    """
    folder = job_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def input_version(spark: SparkSession, folder: str) -> str:
    """A text that changes with the name, size or time of any file below ``folder``, so that what was
    derived from earlier data is not taken for the current result."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    found = []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return "\n".join([folder, *sorted(found)])


def stable_dir(spark: SparkSession, name: str, key: str) -> str:
    """A folder below the checkpoint root that is the same for the same ``name`` and ``key``.

    Jobs whose outputs feed later queries (a saved model, its forecasts) write
    here, so a later query finds them.
    """
    import hashlib

    from airpanel import __version__

    # the package version is part of the key, so output of an older release is never resumed
    digest = hashlib.sha1(f"{__version__}:{key}".encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/airpanel/{name}/{digest}"
