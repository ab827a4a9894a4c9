"""Streaming validation and ingestion of new loans from raw CSV lines."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from riskloom.operators.rollup import count_if, rollup, total
from riskloom.plans.deliveries import LOAN_LINE_SCHEMA
from riskloom.runtime import run_in_parallel
from riskloom.sources.csv_lines import VALIDATION_STATUSES
from riskloom.streaming.queries import append_batch, read_batches, start


@dataclass(frozen=True)
class LoanLoader:
    """Appends valid lines to ``<out_dir>/loans`` and invalid ones to ``<out_dir>/quarantine``.

    The schema is declared, so a file's lines may arrive in any batch, before or after its header.
    """

    out_dir: str

    def start(self, lines: DataFrame, interval: str | None = None) -> StreamingQuery:
        writer = LOAN_LINE_SCHEMA.check(lines).writeStream.foreachBatch(self._store)
        return start(writer, self.out_dir, interval)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return each file's line counts by validation status and its total loaded loan amount."""
        loans = read_batches(spark, f"{self.out_dir}/loans").withColumn(
            "verdict", lit("ok")
        )
        quarantine = read_batches(spark, f"{self.out_dir}/quarantine")
        counts = [
            count_if(f"{status}_lines", f"verdict = '{status}'")
            for status in VALIDATION_STATUSES
        ]
        lines = loans.unionByName(quarantine, allowMissingColumns=True)
        return rollup(
            lines, "file_name", [*counts, total("loaded_amount", "amt_credit_sum")]
        )

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        outputs = {
            "loans": LOAN_LINE_SCHEMA.accepted(batch_df),
            "quarantine": LOAN_LINE_SCHEMA.rejected(batch_df),
        }
        writes = [
            partial(append_batch, df, f"{self.out_dir}/{name}", batch_id)
            for name, df in outputs.items()
        ]
        batch_df.persist()
        try:
            run_in_parallel(batch_df.sparkSession, *writes)
        finally:
            batch_df.unpersist()
