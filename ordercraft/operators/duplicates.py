"""Reports of records delivered more than once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordercraft.operators.dimensions import join_dimension
from ordercraft.session import reliable_checkpoint

# Hashes of repeated records are broadcast up to this measured size.
REPEATED_HASHES_BROADCAST_BYTES = 256 * 2**20


def repeated_records(df: DataFrame, fields: Sequence[str], source: str) -> DataFrame:
    """Records (equal in every field, NULL equal to NULL) held by more than one row.

    ``copies`` counts the rows holding a record and ``files`` the distinct
    ``source`` values among them.  Most records are delivered once, so rows are
    first counted by a hash of their fields, which shuffles 8 bytes a row and no
    text.  Only rows whose hash repeats are then compared field by field: per
    record and source, and per record, each combined per task before its
    shuffle.  A record repeated in a third of all rows thus reaches the final
    aggregation as one row per source holding it, not as every copy.
    """
    hashed = df.select(*fields, source, F.xxhash64(*fields).alias("_hash"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1").select("_hash")
    suspects = join_dimension(hashed, reliable_checkpoint(repeated), "_hash", limit_bytes=REPEATED_HASHES_BROADCAST_BYTES)
    per_source = suspects.groupBy(*fields, source).agg(F.count(F.lit(1)).alias("_copies"))
    per_record = per_source.groupBy(*fields).agg(
        F.sum("_copies").alias("copies"), F.count(F.lit(1)).alias("files")
    )
    return per_record.filter(F.col("copies") > 1)
