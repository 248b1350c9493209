"""A compact probabilistic set of texts, stored and queried as a table.

Each text is stored as a three-byte fingerprint in a hash bucket, about 3.2 bytes per text in total.
There are no false negatives, and the false positive rate is about 1 in 100,000. Unlike a single
Bloom filter, the set is never merged on one machine, so it scales to any size.
"""

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wikisift.sources import filesystem

_TEXTS_PER_BUCKET = 64
_BUCKETS_PER_FILE = 16_384
_LAYOUT_FILE = "_layout.json"


def _bucket(column: str, num_buckets: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(column), 24) % num_buckets


def _hex_fingerprint(column: str) -> Column:
    return F.lpad(F.hex(F.xxhash64(column).bitwiseAND(0xFFFFFF)), 6, "0")


def write_fingerprints(texts: DataFrame, column: str, path: str) -> None:
    """Overwrite ``path`` with the fingerprints of ``texts``, a materialized, deduplicated table."""
    num_buckets = texts.count() // _TEXTS_PER_BUCKET + 1
    fingerprints = F.array_join(
        F.sort_array(F.collect_set(_hex_fingerprint(column))), ""
    )
    buckets = texts.groupBy(_bucket(column, num_buckets).alias("_bucket")).agg(
        F.unhex(fingerprints).alias("_prints")
    )
    num_files = num_buckets // _BUCKETS_PER_FILE + 1
    buckets.repartition(num_files, "_bucket").write.mode("overwrite").parquet(path)
    filesystem.publish_text(
        texts.sparkSession, path, _LAYOUT_FILE, json.dumps({"buckets": num_buckets})
    )


def _read_fingerprints(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    layout = json.loads(filesystem.read_text(spark, f"{path}/{_LAYOUT_FILE}"))
    reader = spark.read.schema("_bucket bigint, _prints binary")
    return reader.parquet(filesystem.escape_glob(path)), layout["buckets"]


def with_membership(
    df: DataFrame, column: str, path: str, output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` for whether the text in ``column`` may be in the stored set.

    ``df`` should be deduplicated on ``column`` so that rows spread evenly across buckets.
    """
    buckets, num_buckets = _read_fingerprints(df.sparkSession, path)
    might_contain = F.contains("_prints", F.unhex(_hex_fingerprint(column)))
    return (
        df.withColumn("_bucket", _bucket(column, num_buckets))
        .join(buckets, "_bucket", "left")
        .select(*df.columns, F.coalesce(might_contain, F.lit(False)).alias(output_col))
    )
