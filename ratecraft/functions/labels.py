"""Rating labels and the seeded hash that splits reviews into training and test rows.

The split depends on the review id alone, so it does not change with row
order, partitioning or repeated rows, and a row at a larger training share is
never a test row at a smaller one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SEED = 42
TWO_TO_32 = 4294967296.0


def hash32(review_id: Column | str, seed: int = SPLIT_SEED) -> Column:
    """First 8 hex digits of md5('<seed>:<id>') as an unsigned integer (bigint)."""
    col = F.col(review_id) if isinstance(review_id, str) else review_id
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def split_u(review_id: Column | str, seed: int = SPLIT_SEED) -> Column:
    """The hash as a fraction in [0, 1)."""
    return hash32(review_id, seed) / F.lit(TWO_TO_32)


def label5(stars: Column | str = "stars") -> Column:
    """The rating itself when it is 1 to 5, else null."""
    col = F.col(stars) if isinstance(stars, str) else stars
    return F.when(col.between(1, 5), col).cast("int")


def label3(stars: Column | str = "stars") -> Column:
    """1 for 1-2 stars (bad), 2 for 3 (average), 3 for 4-5 (good), else null."""
    col = F.col(stars) if isinstance(stars, str) else stars
    return (F.when(col.isin(1, 2), F.lit(1))
            .when(col == 3, F.lit(2))
            .when(col.isin(4, 5), F.lit(3))).cast("int")


def label_for(classes: int, stars: Column | str = "stars") -> Column:
    if classes == 5:
        return label5(stars)
    if classes == 3:
        return label3(stars)
    raise ValueError("classes must be 3 or 5")
