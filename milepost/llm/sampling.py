"""Size-bounded stratified sampling for model training."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.sources.scratch import materialize

MAX_LABELS = 1_000


def bounded_sample(
    df: DataFrame, row_size: Column, max_rows: int, max_bytes: int
) -> pa.Table:
    """Sample up to ``max_rows`` distinct (``label``, ``value``) rows whose ``row_size`` totals at most ``max_bytes``.

    Supports up to ``MAX_LABELS`` labels, which must be non-null. Both limits are split equally across labels so that
    rare labels are represented; ``weight`` is proportional to the number of input rows a sampled row represents. Rows
    larger than a quarter of ``max_bytes`` are skipped. Rows are selected and ordered by a content hash, so the sample
    is deterministic regardless of partitioning and retries.
    """
    df = df.select("label", "value", row_size.cast("long").alias("size")).filter(
        F.col("size") <= max_bytes // 4
    )
    label_stats = (
        df.groupBy("label")
        .agg(F.count("*"), F.sum("size"))
        .orderBy("label")
        .take(MAX_LABELS + 1)
    )
    if len(label_stats) > MAX_LABELS:
        raise ValueError(f"expected at most {MAX_LABELS} different labels")
    weights = [
        max(
            1.0,
            len(label_stats) * num_rows / max_rows,
            len(label_stats) * num_bytes / max_bytes,
        )
        for _, num_rows, num_bytes in label_stats
    ]
    labels = F.lit([label for label, _, _ in label_stats]).cast(
        f"array<{df.schema['label'].dataType.simpleString()}>"
    )
    weight = F.map_from_arrays(labels, F.lit(weights).cast("array<double>"))[
        F.col("label")
    ]
    uniform = F.shiftrightunsigned(F.xxhash64("label", "value"), 11) / float(1 << 53)
    candidates_df = materialize(
        df.withColumns({"weight": weight, "draw": uniform * weight})
        .filter("draw < 1")
        .distinct()
    )

    # Sampling only meets the limits in expectation; drop the rows with the highest draws to enforce them.
    sorted_draws = (
        candidates_df.select("draw", "size").toArrow().sort_by("draw")[:max_rows]
    )
    accepted_draws = sorted_draws["draw"].to_numpy()[
        np.cumsum(sorted_draws["size"].to_numpy()) <= max_bytes
    ]
    sample = candidates_df.filter(
        F.col("draw") <= float(accepted_draws.max(initial=-1))
    ).toArrow()
    return sample.sort_by("draw").select(["label", "value", "weight"])
