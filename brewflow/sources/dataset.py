"""Access a data folder containing the product table, CSV lines and stored topics, each as ``{name}.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from brewflow import schemas, topic_names
from brewflow.sources.tables import FolderTable
from brewflow.storage import SharedPath

TABLES = {
    "product_csv_lines": schemas.CSV_LINE,
    "coffee_products": schemas.PRODUCT_TABLE,
    "drink_records": schemas.RECORD,
    "nutrition_records": schemas.RECORD,
    "producer_runs": schemas.PRODUCER_RUN,
    "sent_messages": schemas.SENT_MESSAGE,
    "result_records": schemas.RESULT_RECORD,
}

# Maps each input topic to the table that stores it.
INPUT_TOPICS = {
    topic_names.PRODUCTS: "drink_records",
    topic_names.NUTRITION_INFO: "nutrition_records",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def open_product_table(spark: SparkSession, data_dir: str) -> FolderTable:
    return FolderTable(spark, table_path(data_dir, "coffee_products"))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream. All available files are processed in a single micro-batch."""
    if not SharedPath(spark, table_path(data_dir, name)).exists():
        raise FileNotFoundError(f"No table {name} in {data_dir}")
    # The file stream source rejects a path to a single file, but accepts a glob pattern that matches one.
    return spark.readStream.schema(TABLES[name]).parquet(
        f"{data_dir}/{{{name}.parquet}}"
    )
