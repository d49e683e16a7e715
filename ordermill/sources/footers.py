"""Validate every file of a Parquet table against the declared schema.

Spark infers a table's schema from one file and reads columns missing from other files as null.
"""

from collections.abc import Iterator, Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordermill.session import MAX_CONCURRENT_ACTIONS, run_concurrently
from ordermill.sources.files import uri_to_read_path
from ordermill.sources.schemas import validate_schema


def validate_file_schemas(
    spark: SparkSession, table: str, uris: Sequence[str], schema: StructType
) -> None:
    """Raise `SchemaError` if any file has a missing column or a type mismatch."""

    def validate_file(uri: str) -> None:
        actual_schema = spark.read.parquet(uri_to_read_path(uri)).schema
        # Partition columns are encoded in the path rather than stored in the file.
        expected_schema = StructType(
            [field for field in schema if f"/{field.name}=" not in uri]
        )
        validate_schema(f"{table} ({uri})", actual_schema, expected_schema)

    check_all = len(uris) <= MAX_CONCURRENT_ACTIONS
    run_concurrently(
        spark,
        validate_file,
        uris if check_all else _sample_one_file_per_schema(spark, uris),
    )


def _sample_one_file_per_schema(spark: SparkSession, uris: Sequence[str]) -> list[str]:
    """Return one file URI per distinct schema, reading only the footers on the executors.

    Files that PyArrow cannot open are always included, so Spark's own reader validates them.
    """

    def add_schema_signatures(batches: Iterator) -> Iterator:
        import pyarrow as pa
        import pyarrow.parquet as pq

        def read_schema_signature(uri: str) -> str:
            try:
                footer = pq.read_metadata(uri.replace("s3a://", "s3://", 1))
            except (OSError, pa.ArrowException):
                return uri
            return str(
                [(c.path, c.physical_type, str(c.logical_type)) for c in footer.schema]
            )

        for batch in batches:
            signatures = [
                read_schema_signature(uri) for uri in batch["uri"].to_pylist()
            ]
            yield batch.append_column("layout", pa.array(signatures, pa.string()))

    files = spark.createDataFrame([(uri,) for uri in uris], "uri string")
    by_schema = files.mapInArrow(
        add_schema_signatures, "uri string, layout string"
    ).groupBy("layout")
    return [uri for _, uri in by_schema.agg(F.min("uri")).collect()]
