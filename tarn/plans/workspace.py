"""Checkpoints and scratch tables in a directory shared by all cluster nodes."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names.

    A session on a single machine that names none gets a temporary one. On a cluster that
    would be a different folder on each executor, so there it is an error.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tarn-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def make_unique_name(prefix: str) -> str:
    """Generate a directory, database, view or function name that is unique across runs."""
    return f"{prefix}_{uuid.uuid4().hex[:16]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return an unused path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{make_unique_name(prefix)}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to reliable storage, so that it survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but write a scratch Parquet table so that Spark knows its actual size.

    A checkpoint inherits the size estimate of its source plan, which iterative joins would square
    on every iteration.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "step"))


class ScratchTable:
    """A scratch table that is replaced on each iteration of a loop, so only one copy is kept."""

    def __init__(self) -> None:
        self._folder: str | None = None

    def write(self, df: DataFrame) -> DataFrame:
        """Materialize ``df``, then delete the previous version, from which ``df`` may derive."""
        spark = df.sparkSession
        previous_path = self._folder
        new_path = new_scratch_path(spark, "step")
        materialized_df, self._folder = _write_and_reload(df, new_path), new_path
        if previous_path:
            hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(previous_path)
            hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
            hadoop_path.getFileSystem(hadoop_conf).delete(hadoop_path, True)
        return materialized_df


class ChangelogTable:
    """An append-only scratch table that stores only the changes from each iteration of a loop."""

    def __init__(self, first: DataFrame):
        self._spark = first.sparkSession
        self._schema = first.schema
        self._folder = new_scratch_path(self._spark, "ledger")
        self.newest = self.add(first)

    def add(self, df: DataFrame) -> DataFrame:
        """Append a batch and return it, reloaded from storage."""
        batch_path = f"{self._folder}/{make_unique_name('pass')}"
        df.write.parquet(batch_path)
        self.newest = self._spark.read.schema(self._schema).parquet(batch_path)
        return self.newest

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(
            self._folder, recursiveFileLookup=True
        )


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
