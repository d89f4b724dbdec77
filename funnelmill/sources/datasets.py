"""Raw Parquet inputs in a data directory, read with declared schemas in batch or streaming mode."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelmill.model import BIGINT, STRING, Field, to_spark_schema
from funnelmill.tables import EXPORT_DATE, RAW_FUNNEL, RAW_TARGETS, SEQ

FILE_NO = Field("file_no", BIGINT, "File of the export that holds the record.")
CSV_TEXT = (
    Field("csv_header", STRING, "Header line of the record's file."),
    Field("csv_record", STRING, "One record as CSV text."),
)

# By default, Spark skips new files that were last modified more than a week before the newest file.
_UNLIMITED_FILE_AGE = "365000d"


@dataclass(frozen=True)
class Dataset:
    """A Parquet file or directory named ``<name>.parquet`` in a data directory."""

    name: str
    schema: StructType

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset with its declared schema."""
        return spark.read.schema(self.schema).parquet(f"{data_dir}/{self.name}.parquet")

    def read_as_stored(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the dataset with the merged schema of its files."""
        return spark.read.parquet(f"{data_dir}/{self.name}.parquet", mergeSchema=True)

    def stream(
        self, spark: SparkSession, data_dir: str, **options: str | int
    ) -> DataFrame:
        """Read the dataset as a stream, including files that arrive later.

        A backlog runs as one micro-batch, which is cheapest, unless ``options`` such as ``maxBytesPerTrigger`` split it.
        """
        reader = (
            spark.readStream.schema(self.schema)
            .option("maxFileAge", _UNLIMITED_FILE_AGE)
            .options(**options)
        )
        # The file source requires a directory or a glob, so express the name as a glob.
        return reader.parquet(f"{data_dir}/{{{self.name}.parquet}}")


# One full export of lead conversions, followed by daily incremental exports of new and updated records.
FUNNEL = Dataset("funnel_raw", to_spark_schema(SEQ, *RAW_FUNNEL.fields))
FUNNEL_UPDATES = Dataset(
    "funnel_updates", to_spark_schema(SEQ, EXPORT_DATE, *RAW_FUNNEL.fields)
)

# Manually maintained monthly targets.
TARGETS = Dataset("metas_raw", to_spark_schema(*RAW_TARGETS.fields))

# Archives of CSV files, one row per record: daily full funnel exports, and the targets file.
FUNNEL_ARCHIVE = Dataset(
    "funnel_csv", to_spark_schema(SEQ, EXPORT_DATE, FILE_NO, *CSV_TEXT)
)
TARGETS_ARCHIVE = Dataset("metas_csv", to_spark_schema(SEQ, *CSV_TEXT))


def read_all_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of the full export (with a null ``export_date``) and all incremental exports."""
    full_df = FUNNEL.read(spark, data_dir)
    updates_df = FUNNEL_UPDATES.read(spark, data_dir)
    return full_df.unionByName(updates_df, allowMissingColumns=True)
