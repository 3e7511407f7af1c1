"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

Each batch of changes is a table of signed counts: a new document adds its
tokens, a deleted one takes them off, and a recounted one does both. A batch
is summed before it is stored, under its own id. A complete batch is final:
storing it again changes nothing, so a repeated run never counts anything twice
and readers never miss a batch that is being replaced. A batch that stopped
half-way isn't read, and its next try replaces it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.bpe import encoder
from tillroll.llm.textbytes import text_slices
from tillroll.sources.tables import committed_numbers

GROUP = ["source", "lang", "tokenizer"]
TOTALS = "source string, lang string, tokenizer string, n_documents long, n_tokens long"


def counted(docs: DataFrame, vocabulary: str, version: str) -> DataFrame:
    """``doc_id``, ``source``, ``lang``, ``tokenizer`` (= ``version``) and ``n_tokens`` per document; a null text has 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(vocabulary)
        for batch in batches:
            counts = [
                len(bpe.ids(part.data[a:b].tobytes()))
                for part in text_slices(batch.column("text"))
                for a, b in zip(part.offsets[:-1].tolist(), part.offsets[1:].tolist(), strict=True)
            ]
            rest = [batch.column(c) for c in ("doc_id", "source", "lang")]
            yield pa.RecordBatch.from_arrays([*rest, pa.array(counts, pa.int64())], names=["doc_id", "source", "lang", "n_tokens"])

    columns = docs.select(F.col("doc_id").cast("long"), "source", "lang", "text")
    counts = columns.mapInArrow(run, "doc_id long, source string, lang string, n_tokens long")
    return counts.select("doc_id", "source", "lang", F.lit(version).alias("tokenizer"), "n_tokens")


def signed(counts: DataFrame, sign: int) -> DataFrame:
    """Counts as changes: ``sign`` 1 to insert the documents, -1 to delete them."""
    return counts.select("doc_id", *GROUP, F.lit(sign).cast("long").alias("n_documents"), (F.col("n_tokens") * sign).alias("n_tokens"))


def changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Signed changes that turn the counts ``before`` into those ``after``; unchanged documents cancel out."""
    return signed(before, -1).union(signed(after, 1))


def commit(batch: DataFrame, root: str, number: int) -> None:
    """Store the sums of a batch of signed changes as batch ``number``, unless that batch is complete already."""
    if number in committed_numbers(batch.sparkSession, root, "batch"):
        return
    sums = batch.groupBy(GROUP).agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
    sums.where("n_documents != 0 or n_tokens != 0").write.mode("overwrite").parquet(f"{root}/batch={number}")


def totals(spark: SparkSession, root: str) -> DataFrame:
    """Totals over all complete batches; groups without documents and tokens have no row."""
    folders = [f"{root}/batch={n}" for n in committed_numbers(spark, root, "batch")]
    rows = spark.read.schema(TOTALS).parquet(*folders) if folders else spark.createDataFrame([], TOTALS)
    sums = rows.groupBy(GROUP).agg(F.sum("n_documents").alias("n_documents"), F.sum("n_tokens").alias("n_tokens"))
    return sums.where("n_documents != 0 or n_tokens != 0")
