"""Small file-system helpers over the Hadoop API, so paths work on any cluster store."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_file(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def make_dir(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def publish(spark: SparkSession, staged: str, final: str) -> bool:
    """Move a finished staging folder to its final name unless that name exists.

    Returns False when the final folder was already published (a replayed batch), so a
    replay never replaces files that readers may have consumed. A failed move raises an error.
    """
    fs, src = _fs(spark, staged)
    _, dst = _fs(spark, final)
    if fs.exists(dst):
        return False
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not move {staged} to {final}")
    return True


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create the file ``path`` with ``text``; False if it exists, so that one of several writers gets it."""
    fs, p = _fs(spark, path)
    fs.mkdirs(p.getParent())
    try:
        out = fs.create(p, False)
    except Py4JJavaError:
        if fs.exists(p):
            return False
        raise
    out.write(bytearray(text.encode()))
    out.close()
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, p = _fs(spark, path)
    data = fs.open(p)
    try:
        return bytes(data.readAllBytes()).decode()
    finally:
        data.close()


def claim(spark: SparkSession, path: str) -> bool:
    """Create the empty file ``path``; False if it exists, so that one of several writers gets it."""
    fs, p = _fs(spark, path)
    return bool(fs.createNewFile(p))


def batch_name(spark: SparkSession, batch_id: int) -> str:
    """A name for a micro-batch. Batch ids restart with every checkpoint, so the id of the running stream, which
    its checkpoint keeps, is part of the name."""
    job = spark.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"
    return f"{job}-{batch_id:012d}"


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path a file stream source accepts: a folder, or a one-file glob for a file."""
    if is_file(spark, path):
        head, last = path[:-1], path[-1]
        return f"{head}[{last}]"
    return path


def modification_time(spark: SparkSession, path: str) -> int:
    """Latest modification time (ms) of a file or of the files under a folder; -1 if absent."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return -1
    status = fs.getFileStatus(p)
    if status.isFile():
        return int(status.getModificationTime())
    latest = int(status.getModificationTime())
    files = fs.listFiles(p, True)
    while files.hasNext():
        latest = max(latest, int(files.next().getModificationTime()))
    return latest
