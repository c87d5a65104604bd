"""Session-level helpers: where jobs keep their state and outputs.

Every folder a job writes lives under the shared folder the cluster names in
``spark.checkpoint.dir`` (or the SparkContext's checkpoint directory), never on a
machine-local path, so that a lost executor or a restarted driver can find it again.
``spark.edupanel.outputDir`` may point outputs somewhere else.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raise if the session names none."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        opt = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root:
        # No checkpoint folder named: fall back to a folder under the session's warehouse.
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_edupanel_checkpoints"
        require_shared(spark.sparkContext.master, root, _fs(spark, root)[0].getScheme())
    if spark.sparkContext._jsc.sc().getCheckpointDir().isEmpty():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def require_shared(master: str, folder: str, scheme: str) -> None:
    """Raise if ``folder`` is on one machine's own disk while the session runs on several."""
    if scheme == "file" and not master.startswith("local"):
        raise RuntimeError(f"set spark.checkpoint.dir to a shared folder: executors cannot see {folder}")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    out = spark.conf.get("spark.edupanel.outputDir", None)
    return out.rstrip("/") if out else checkpoint_root(spark) + "/edupanel"


def output_path(spark: SparkSession, *parts: str) -> str:
    return "/".join([output_root(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A folder name no earlier run has used, for state private to one run."""
    return "/".join([checkpoint_root(spark), "edupanel-run", *parts, uuid.uuid4().hex])


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back, so that several jobs can read it at the cost of one."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def _editions(spark: SparkSession, path: str) -> list[str]:
    """Names of all whole editions of a marker file, oldest first."""
    folder, _, name = path.rpartition("/")
    return [x for x in list_names(spark, folder) if x.startswith(f"{name}.") and x.rpartition(".")[2].isdigit()]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new edition of a small marker file.

    The text is written under a temporary name and then renamed to the next edition's, so a stop
    at any point leaves the last whole edition in force. Earlier editions stay.
    """
    editions = _editions(spark, path)
    number = int(editions[-1].rpartition(".")[2]) + 1 if editions else 1
    fs, tmp = _fs(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    _, new = _fs(spark, f"{path}.{number:012d}")
    if fs.exists(new) or not fs.rename(tmp, new):
        raise RuntimeError(f"{path}: another writer has made edition {number}")


def read_text(spark: SparkSession, path: str) -> str | None:
    """The latest edition of a marker file, or None if there is none."""
    editions = _editions(spark, path)
    if not editions:
        return None
    fs, p = _fs(spark, f"{path.rpartition('/')[0]}/{editions[-1]}")
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        while (line := reader.readLine()) is not None:
            lines.append(line)
        return "\n".join(lines)
    finally:
        stream.close()


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never call it on a path from the caller)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def fingerprint(spark: SparkSession, paths: list[str], *extra: object) -> str:
    """Short hash of the names, sizes and modification times of all files under ``paths``, plus ``extra``.

    Used to name state folders so that a rerun over unchanged inputs finds its saved rounds.
    """
    present = [path for path in paths if path_exists(spark, path)]
    files = None
    if present:
        found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(present)
        one_file = F.xxhash64("path", "length", "modificationTime")
        files = tuple(found.agg(F.count("*"), F.bit_xor(one_file)).first())
    return hashlib.sha256(repr((paths, files, extra)).encode()).hexdigest()[:16]
