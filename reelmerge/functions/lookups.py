"""Word lookups against a small dictionary embedded in the query plan as a literal."""

import json
import zlib
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

WORDS_PER_BUCKET = 4


def lookup_word_weight(word: Column, weights: Mapping[str, float]) -> Column:
    """Return the weight of ``word``, or 0 if it is null or not in ``weights``.

    Spark map lookups are linear scans, so the words are bucketed into many small maps by CRC32.
    """
    buckets: list[dict[str, float]] = [
        {} for _ in range(len(weights) // WORDS_PER_BUCKET + 1)
    ]
    for term, weight in weights.items():
        buckets[zlib.crc32(term.encode()) % len(buckets)][term] = weight
    bucket_maps = F.from_json(F.lit(json.dumps(buckets)), "array<map<string, double>>")
    bucket = F.get(bucket_maps, (F.crc32(word) % len(buckets)).cast("int"))
    return F.coalesce(bucket[word], F.lit(0.0))
