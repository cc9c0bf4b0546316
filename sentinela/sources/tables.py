"""Reading, writing and laying out tables.

Tables are Parquet folders or files, read with their declared schema.  A change
never overwrites what a plan reads: every change writes a new snapshot folder
and reads it back, so values drawn at random (password salts) are drawn once.
"""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sentinela.sources import schemas

_LOCAL_WORK_DIRS: dict[int, str] = {}


def table_path(tables_dir: str, name: str) -> str:
    """Path of a named table stored as ``<tables_dir>/<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a named table with its declared schema."""
    schema = schema or schemas.SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet and refuse it unless its stored columns and types are the declared ones.

    The footers of all files are read, in parallel, and must agree on the types; the data is
    then read with the declared schema, never an inferred one.
    """
    try:
        stored = spark.read.option("mergeSchema", "true").parquet(path).schema
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
        raise ValueError(f"{path} does not match the declared schema: its files differ: {error}") from error
    stored_fields = {f.name: f.dataType for f in stored.fields}
    problems = []
    for field in schema.fields:
        got = stored_fields.get(field.name)
        if got is None:
            problems.append(f"missing column {field.name}")
        elif got != field.dataType:
            problems.append(f"column {field.name} is {got.simpleString()}, declared {field.dataType.simpleString()}")
    if problems:
        raise ValueError(f"{path} does not match the declared schema: " + "; ".join(problems))
    return spark.read.schema(schema).parquet(path)


def work_dir(spark: SparkSession) -> str:
    """Shared folder for snapshots, layouts, stream sinks and checkpoints.

    It is the session's ``spark.checkpoint.dir``, which a cluster points at shared storage.
    Only a local-mode session without that setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    key = id(sc)
    if key not in _LOCAL_WORK_DIRS:
        path = tempfile.mkdtemp(prefix="sentinela-")
        sc.setCheckpointDir(path)
        spark.conf.set("spark.checkpoint.dir", path)
        _LOCAL_WORK_DIRS[key] = path
    return _LOCAL_WORK_DIRS[key]


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the work folder."""
    return f"{work_dir(spark)}/{job}/{uuid.uuid4().hex}"


def write_snapshot(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write ``df`` once as a new Parquet folder and return the table read back from it."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    spark = df.sparkSession
    back = spark.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def write_snapshot_over(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Like ``write_snapshot``, but replace the folder if a failed earlier attempt left one.

    For output folders named by a micro-batch id, which a replayed batch writes again.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    return back.select(*df.columns)


def create_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Create an empty typed table and return it."""
    return write_snapshot(spark.createDataFrame([], schema), path)


def create_table_as(df: DataFrame, path: str) -> DataFrame:
    """Store a query result as an independent table."""
    return write_snapshot(df, path)


def drop_table(spark: SparkSession, path: str, created_here: bool) -> None:
    """Remove a table folder; only a table this run created itself may be removed."""
    if not created_here:
        raise ValueError("refusing to remove a table this run did not create")
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def files_version(spark: SparkSession, path: str) -> str:
    """A value that changes with the paths, sizes or times of change of a table's files; their content isn't read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("path", "length", "modificationTime")).alias("hash")).first()
    return f"{row['n']}-{row['hash']}"


def with_flag_columns(exams: DataFrame, origin: str) -> DataFrame:
    """Exams with ``fl_internacao`` and ``fl_covid``, the two stored subset flags."""
    from sentinela.functions.rules import is_covid_exam

    return exams.withColumns({
        "fl_internacao": F.coalesce(F.col("de_origem") == F.lit(origin), F.lit(False)),
        "fl_covid": F.coalesce(is_covid_exam(F.col("de_exame")), F.lit(False)),
    })


def write_flag_layout(exams: DataFrame, path: str, origin: str) -> DataFrame:
    """Store exams partitioned by the inpatient and COVID flags.

    This replaces the two partial indexes of a row store: a read filtered on either flag
    prunes to its partitions and never opens the files of the other rows.
    """
    # No shuffle: every task writes at most one file per flag combination.  Sorting by
    # collection date inside each file tightens the row-group date statistics, so month
    # filters skip row groups as well as folders.
    flagged = with_flag_columns(exams, origin).sortWithinPartitions("fl_internacao", "fl_covid", "dt_coleta")
    return write_snapshot(flagged, path, partition_by=("fl_internacao", "fl_covid"))


def read_flag_layout(spark: SparkSession, path: str) -> DataFrame:
    """Read the flag layout with its declared schema (flags come from the folder names)."""
    schema = T.StructType(list(schemas.EXAMES.fields) + [
        T.StructField("fl_internacao", T.BooleanType(), True),
        T.StructField("fl_covid", T.BooleanType(), True),
    ])
    return spark.read.schema(schema).parquet(path)
