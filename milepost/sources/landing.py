"""The landing directory, where gateways upload files with one JSON ping per line.

An upload is either a plain file or, when written by Spark, a directory of part files named after the upload. A plain
file whose name starts with a dot or an underscore is treated as incomplete and ignored.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.limits import bytes_per_batch, rows_per_group

# File names are encoded as URL-safe Base64 and split across two directory levels, as the longest would not fit in one.
# Each partition value ends in an underscore, because Spark does not use empty strings in partition directory names.
_CHARACTERS_PER_FOLDER = 200
_PART_FILE_PATTERN = r"/upload=([\w-]*)_/rest=([\w-]*)_/[^/]+$"


def write_landing_files(lines: DataFrame, landing_dir: str) -> None:
    """Write each ``source_file`` as one UTF-8 file containing its ``raw_line`` values in ``line_no`` order.

    An upload that exceeds the per-task row limit is written as several part files but still ingested as one file.
    """
    encoded = F.translate(
        F.base64(F.col("source_file").cast("binary")), "+/=\r\n", "-_"
    )
    head = F.left(encoded, F.lit(_CHARACTERS_PER_FOLDER))
    tail = F.substr(encoded, F.lit(_CHARACTERS_PER_FOLDER + 1))
    (
        lines.repartition(
            "source_file",
            F.floor(F.col("line_no") / rows_per_group(lines.sparkSession)),
        )
        .withColumns(
            {"upload": F.concat(head, F.lit("_")), "rest": F.concat(tail, F.lit("_"))}
        )
        .sortWithinPartitions("upload", "rest", "line_no")
        .select("upload", "rest", "raw_line")
        .write.mode("append")
        .partitionBy("upload", "rest")
        .text(landing_dir)
    )


def read_landing_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Stream each non-blank ``line``, oldest files first, in size-limited micro-batches.

    ``_source_file`` is the upload's URI. For an upload written by Spark, it is the URI of the equivalent plain file.
    """
    path = F.col("_metadata.file_path")
    encoded = F.translate(
        F.substring_index(F.regexp_replace(path, _PART_FILE_PATTERN, "/$1$2"), "/", -1),
        "-_",
        "+/",
    )
    file_name = F.replace(
        F.url_encode(F.unbase64(encoded).cast("string")), F.lit("+"), F.lit("%20")
    )
    base_dir = F.regexp_replace(path, _PART_FILE_PATTERN, "/")
    upload_uri = F.when(base_dir == path, path).otherwise(F.concat(base_dir, file_name))
    # By default, Spark ignores files over a week older than the newest, such as those restored from a backup.
    return (
        spark.readStream.options(
            maxFileAge="36500d", maxBytesPerTrigger=bytes_per_batch(spark)
        )
        .text(landing_dir, recursiveFileLookup=True)
        .select(F.col("value").alias("line"), upload_uri.alias("_source_file"))
        .filter(has_content("line"))
    )


def has_content(line_col: str) -> Column:
    return F.col(line_col).rlike(r"(?U)\S")


def upload_name(source_file_col: str) -> Column:
    """Extract the original file name from a ``_source_file`` URI."""
    return F.try_url_decode(
        F.replace(F.substring_index(source_file_col, "/", -1), F.lit("+"), F.lit("%2B"))
    )
