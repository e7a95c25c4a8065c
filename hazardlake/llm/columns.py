"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hash values are compared with fractions of this many steps.
SAMPLE_STEPS = 1 << 20


#: Texts that a Python worker gets at once.
TEXTS_PER_BATCH = 500


def hand_out_texts(spark: SparkSession) -> None:
    """Make the session give Python workers whole texts in small batches, since
    texts are long and every worker holds a batch in memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(TEXTS_PER_BATCH))


def bounded_sample(
    rows: DataFrame, key: str, size: int, by: Sequence[str] = (), seed: int = 7
) -> DataFrame:
    """About ``size`` rows of each group of ``by``, or all rows of a smaller
    group, chosen by a hash of ``key`` so that the choice is repeatable.

    One count per group is collected, so ``by`` must name columns with few
    values.  The expected number of rows per group never exceeds ``size``.
    """
    counts = rows.groupBy(*by).count().collect()
    step = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(SAMPLE_STEPS))
    keep = F.lit(False)
    for row in counts:
        if row["count"]:
            same = F.lit(True)
            for name in by:
                same = same & F.col(name).eqNullSafe(F.lit(row[name]))
            keep = keep | (same & (step < math.ceil(SAMPLE_STEPS * min(1.0, size / row["count"]))))
    return rows.where(keep)


def held_out(key: str, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model learns from."""
    return F.pmod(F.crc32(F.col(key).cast("string").cast("binary")), F.lit(folds)) == fold
