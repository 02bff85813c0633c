"""Read corpus tables, each stored as ``<name>.parquet`` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.datasets import table_path

TABLE_COLUMNS = {
    "documents": ("doc_id", "text", "lang", "source", "n_chars"),
    "labels": ("doc_id", "quality", "toxic"),
    "benchmark": ("item_id", "text"),
    "pages": ("page_id", "url", "html"),
    "embeddings": ("vec_id", "embedding"),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, selecting the columns listed in ``TABLE_COLUMNS``."""
    return spark.read.parquet(table_path(data_dir, name)).select(*TABLE_COLUMNS[name])
