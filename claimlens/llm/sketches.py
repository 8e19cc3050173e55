"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash in a fixed lowest fraction of all hash
values. It grows with its document, so sketches of very unequal documents
still show how much of one is contained in the other, and the sketch of a
union is the union of the sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
#: Half of all hashes: texts of a few dozen words keep enough of them to compare.
FRACTION = 1 / 2


def add_sketch(df: DataFrame, text: str, name: str, shingle: int = SHINGLE, fraction: float = FRACTION) -> DataFrame:
    """``df`` with column ``name``: the sorted hashes that the sketch of column ``text`` keeps.

    Words are runs without white space. If no hash lies in the fraction, the
    smallest one is kept, so no sketch is empty and unions still hold. Fewer
    words than a shingle make one shingle; null texts count as empty.
    """
    words, hashes, shingles = f"{name}__words", f"{name}__hashes", f"{name}__shingles"
    limit = -(1 << 63) + int(fraction * (1 << 64))
    count = F.size(hashes)
    rolled = F.transform(F.sequence(F.lit(0), count - shingle),
                         lambda i: F.xxhash64(*(F.get(F.col(hashes), i + k) for k in range(shingle))))
    low = F.filter(shingles, lambda h: h < F.lit(limit))
    return (
        df.withColumn(words, F.split(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", " ")), " "))
        .withColumn(hashes, F.transform(words, lambda w: F.xxhash64(w)))
        .withColumn(shingles, F.when(count >= shingle, rolled).otherwise(F.array(F.xxhash64(hashes))))
        .withColumn(name, F.when(F.exists(shingles, lambda h: h < F.lit(limit)), F.array_sort(F.array_distinct(low)))
                    .otherwise(F.array(F.array_min(shingles))))
        .drop(words, hashes, shingles)
    )


def containment(a: Column | str, b: Column | str) -> Column:
    """Share of the smaller sketch's hashes that the other one holds too: 0 to 1."""
    return F.size(F.array_intersect(a, b)) / F.least(F.size(a), F.size(b))


def sketch_text(sketch: Column | str) -> Column:
    """A sketch as text: its hashes in hexadecimal digits, in order."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))
