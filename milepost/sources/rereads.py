"""Avoid reprocessing rewritten directories, which Spark's file streams would reread as they track files by name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.sources.folders import read_if_present


def skip_rewritten_folders(
    stream: DataFrame, table_path: str, checkpoint: str
) -> DataFrame:
    """Filter out directories that were rewritten after the stream read them, as of the time of this call.

    The checkpoint lists the processed files, and all files from a single write share a UUID in their names.
    """
    spark = stream.sparkSession
    processed_files = read_if_present(
        spark, f"{checkpoint}/sources", "json", "path STRING"
    )
    current_files = (
        None
        if processed_files is None
        else read_if_present(spark, table_path, "binaryFile")
    )
    if current_files is None:
        return stream

    def extract_directory(path_col: str) -> Column:
        return F.regexp_extract(
            path_col, rf".*/\Q{table_path.rpartition('/')[2]}\E/(.*)/", 1
        )

    rewritten_df = (
        processed_files.selectExpr("path", "true AS was_read")
        .union(current_files.selectExpr("path", "false"))
        .select(
            extract_directory("path").alias("folder"),
            F.substring_index("path", "/", -1).alias("file"),
            "was_read",
        )
        .filter("folder != ''")
        .groupBy("folder")
        .agg(
            F.expr(
                "size(collect_set(regexp_extract(file, '^part-[0-9]+-(.{36})'))) AS writes"
            ),
            F.expr(
                "size(collect_set(file)) - size(collect_set(if(was_read, file, NULL))) AS unread"
            ),
        )
        .filter("writes > 1 AND unread > 0")
    )
    rewritten_dirs = [row.folder for row in rewritten_df.collect()]
    # This filter runs on every row, and a regex match would take several times as long as reading the row.
    for depth in {directory.count("/") + 1 for directory in rewritten_dirs}:
        relative_path = F.substring_index("_metadata.file_path", "/", -depth - 1)
        stream = stream.filter(
            ~F.substring_index(relative_path, "/", depth).isin(rewritten_dirs)
        )
    return stream
