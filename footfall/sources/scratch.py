"""Materialize intermediate results on shared storage so they survive executor loss."""

import atexit
import logging
import shutil
import tempfile
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from footfall.sources.files import HadoopFileSystem

logger = logging.getLogger(__name__)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="footfall-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid4().hex}"


class Scratch:
    """A temporary directory for one job's intermediate results.

    When used as a context manager, the directory is removed on exit. Otherwise it remains until
    the process exits, since returned DataFrames may still read from it.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")
        self._files = HadoopFileSystem(spark, self._folder)
        atexit.register(self._remove)

    def keep(self, df: DataFrame, stage_name: str) -> DataFrame:
        """Materialize `df` and truncate its lineage, for results that are reused or built in a loop.

        Storing it as Parquet enables column pruning for each consumer and gives the planner an
        accurate size when it picks a join strategy.
        """
        path = f"{self._folder}/{stage_name}-{uuid4().hex[:8]}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        atexit.unregister(self._remove)
        self._remove()

    def _remove(self) -> None:
        try:
            self._files.remove_folder(self._folder)
        except (Py4JError, ConnectionError):
            logger.warning("could not remove the scratch folder %s", self._folder)
