"""Streaming enrichment and scoring of new applications."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from riskloom.models.imported import NamedTrees
from riskloom.operators.joins import attach, having_key
from riskloom.plans.history import PREVIOUS_SUFFIX, HistoryTables
from riskloom.plans.layout import APPLICANT_KEY, LABEL, Outputs
from riskloom.sources import files
from riskloom.sources.tables import replace_table
from riskloom.streaming.queries import append_batch, read_batches, start


@dataclass(frozen=True)
class ApplicationEnricher:
    """Appends every application, with its 20 history features, to ``<out_dir>/applications``."""

    out_dir: str
    history: HistoryTables

    def start(
        self, applications: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Materialize the history features on the first run, then join them to each micro-batch."""
        spark = applications.sparkSession
        path = f"{self.out_dir}/history_features"
        if not files.exists(spark, f"{path}/_complete"):
            replace_table(self.history.features().orderBy(APPLICANT_KEY), path)
            files.write_text(spark, f"{path}/_complete", "")
        features = spark.read.parquet(path)

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            # The features are sorted by key, so the scan skips files outside the batch's key range.
            # Spark broadcasts the keys of a small batch, which avoids shuffling the remaining rows.
            key_range = batch_df.agg(F.min(APPLICANT_KEY), F.max(APPLICANT_KEY)).first()
            lookup_df = having_key(
                features.filter(col(APPLICANT_KEY).between(*key_range)),
                batch_df,
                APPLICANT_KEY,
            )
            enriched_df = attach(batch_df, lookup_df, APPLICANT_KEY, PREVIOUS_SUFFIX)
            append_batch(enriched_df, f"{self.out_dir}/applications", batch_id)

        return start(
            applications.writeStream.foreachBatch(write_batch), self.out_dir, interval
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, f"{self.out_dir}/applications")


@dataclass(frozen=True)
class ApplicationScorer:
    """Scores every application with a tree ensemble, appending to ``<out_dir>/predictions``."""

    out_dir: str
    model: NamedTrees

    def start(
        self, applications: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        scores = self.model.score(applications, APPLICANT_KEY, LABEL)
        output_path = Outputs(self.out_dir).predictions
        writer = scores.writeStream.format("parquet").option("path", output_path)
        return start(writer, self.out_dir, interval)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(Outputs(self.out_dir).predictions)
