"""The micro-batch context passed to a stream's writers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from milepost.sources.folders import read_if_present


@dataclass(frozen=True)
class Batch:
    """A micro-batch whose ``name`` is stable across replays and unique across all batches and streams."""

    checkpoint: str
    name: str

    def part(self, number: int) -> "Batch":
        return Batch(self.checkpoint, f"{self.name}-{number}")

    def keep(self, label: str, df: DataFrame) -> DataFrame:
        """Materialize ``df`` under the checkpoint directory. A replay reads the saved rows instead of recomputing.

        Use this for results that depend on a table that the same batch later modifies.
        """
        spark = df.sparkSession
        path = f"{self.checkpoint}/results/{self.name}/{label}"
        if read_if_present(spark, f"{path}/_SUCCESS", "text") is None:
            df.write.parquet(path, mode="overwrite")
        return spark.read.schema(df.schema).parquet(path)
