"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from wardlens.llm.batches import columns_except
from wardlens.session import settings
from wardlens.sources.folders import materialize, create_scratch_folder, scratch_scope

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in shared scratch space and clean up its shuffle files immediately."""
    with settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df)


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it wrote."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope(), settings(spark, _SHUFFLE_CLEANUP_CONF):
        df = build_df()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``, for operators that use it as a lookup and sort key.

    Rows with a null id are dropped. Among duplicates, the row whose text sorts last is kept.
    Texts are shuffled only if there are duplicate ids.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs
    row = struct(*columns_except(docs))
    max_row = max_by(row, struct("text", row.cast("string")))
    return docs.groupBy("doc_id").agg(max_row.alias("row")).select("row.*")


def ordered_texts(docs: DataFrame) -> DataFrame:
    """Return the ids and texts of the deduplicated documents, globally sorted by ``doc_id``."""
    texts = deduplicate_documents(docs.select("doc_id", "text"))
    return texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")


class Corpus:
    """Deduplicated documents as ``doc_id``, ``text`` and a ``rest`` struct, to avoid name clashes.

    An operator may join ``rows`` on ``doc_id`` several times. As long as each join keeps all three
    columns, Spark shuffles them once and reuses the exchange.
    """

    def __init__(self, docs: DataFrame):
        self._docs = docs
        rest = struct(*columns_except(docs, "text")).alias("rest")
        doc_id = col("doc_id").cast("long").alias("doc_id")
        self.rows = deduplicate_documents(docs).select(doc_id, "text", rest)

    def restored(self, df: DataFrame, *added_cols: str) -> DataFrame:
        """Restore the original columns and append ``added_cols``, replacing same-named columns."""
        original_cols = [
            col("text") if name.lower() == "text" else col("rest")[name].alias(name)
            for name in self._docs.drop(*added_cols).columns
        ]
        return df.select(*original_cols, *added_cols)
