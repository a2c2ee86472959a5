"""Session helpers: reliable checkpoint folder and job output locations."""

from __future__ import annotations

import os
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage. Only when it is unset
    and Spark runs in local mode does this fall back to a fresh local folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running isospark jobs")
        configured = tempfile.mkdtemp(prefix="isospark-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def job_output_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for a job's written output, beside the checkpoints.

    ``spark.isospark.output.dir`` overrides the location; otherwise outputs go
    under the checkpoint folder, which the cluster already shares.
    """
    base = spark.conf.get("spark.isospark.output.dir", None)
    if not base:
        base = checkpoint_dir(spark).rstrip("/") + "/isospark-output"
    return f"{base.rstrip('/')}/{job}-{uuid.uuid4().hex[:12]}"


def results_root(spark: SparkSession, job: str) -> str:
    """The folder that keeps a job's results from one run to the next, beside the checkpoints unless
    ``spark.isospark.output.dir`` names another place."""
    base = spark.conf.get("spark.isospark.output.dir", None)
    if not base:
        # Spark keeps its own checkpoints in a new subfolder per application; results outlive it.
        base = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/") + "/isospark-results"
    return f"{base.rstrip('/')}/{job}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``isospark`` importable in Python workers, once per application.

    The package is zipped from its installed location and added with
    ``addPyFile``, which distributes it to every executor.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    root = os.path.dirname(pkg_dir)
    target = os.path.join(tempfile.mkdtemp(prefix="isospark-pkg-"), "isospark.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in folder:
                continue
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, root))
    sc.addPyFile(target)
    _SHIPPED.add(app)


# Most rows of a parameter table (requests, files, models) broadcast to every
# executor; a few hundred bytes each, so the broadcast stays well under 1 GB.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` hinted for broadcast once a bounded count proves it small.

    Joining a large table on a skewed key (one file may hold a third of all
    lines) must not hash-partition the large side. Parameter tables are
    counted with ``limit(max_rows + 1)``, which stops early, and broadcast
    when within the bound; a larger table is left to the planner, whose
    adaptive skew handling splits hot partitions of a shuffled join.
    """
    from pyspark.sql import functions as F

    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def local_frame(spark: SparkSession, rows: list, schema) -> DataFrame:
    """A small DataFrame of given rows, sent as one Arrow table and planned on the JVM side.

    Meant for parameter tables (one row per forest or request), never data.
    ``schema`` is a StructType; ``rows`` are tuples or Rows in its field order.
    """
    import pyarrow as pa
    from pyspark.sql.pandas.types import to_arrow_schema

    columns = list(zip(*rows)) or [()] * len(schema)
    fields = to_arrow_schema(schema)
    table = pa.Table.from_arrays([pa.array(list(c), f.type) for c, f in zip(columns, fields)], schema=fields)
    return spark.createDataFrame(table, schema)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the file system that holds it."""
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` (creating the parent), as one file-system operation."""
    fs, s = _hadoop_fs(spark, src)
    _, t = _hadoop_fs(spark, dst)
    parent = t.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, t))


def publish(spark: SparkSession, staged: str, target: str) -> None:
    """Put the finished folder ``staged`` in the place of ``target``.

    Nothing is deleted: an earlier folder stays beside the new one under a
    name that starts with "_replaced", which Spark's readers pass over.
    """
    target = target.rstrip("/")
    if path_exists(spark, target):
        parent, _, name = target.rpartition("/")
        rename_path(spark, target, f"{parent}/_replaced-{time.time_ns():020d}-{name}")
    if not rename_path(spark, staged, target):
        raise OSError(f"could not move {staged} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """An empty file at ``path``, whose name is all it says."""
    fs, p = _hadoop_fs(spark, path)
    fs.create(p).close()


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it is missing)."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


_WORK_FOLDERS: dict[str, str] = {}


def work_folder(spark: SparkSession) -> str:
    """This application's own folder for written intermediate tables, beside the checkpoints.

    It is made on first use and deleted when the Python process ends.
    """
    app = spark.sparkContext.applicationId
    if app not in _WORK_FOLDERS:
        import atexit

        folder = job_output_root(spark, "work")
        _WORK_FOLDERS[app] = folder
        atexit.register(_delete_work_folder, spark, folder)
    return _WORK_FOLDERS[app]


def _delete_work_folder(spark: SparkSession, folder: str) -> None:
    if spark.sparkContext._jsc is None:
        return
    delete_own(spark, folder)


def delete_own(spark: SparkSession, folder: str) -> None:
    """Delete a folder that this process made; never one that a caller, a setting or the data names."""
    fs, p = _hadoop_fs(spark, folder)
    fs.delete(p, True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps read the copy, so nothing above it runs twice, its rows cannot
    differ between readers, and a lost executor costs only the tasks it ran.
    """
    spark = df.sparkSession
    path = f"{work_folder(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
