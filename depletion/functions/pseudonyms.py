"""Keys replaced by pseudonyms that only the holder of a secret can compute."""

from __future__ import annotations

import hashlib
import hmac

from pyspark.sql import Column
from pyspark.sql import functions as F

_HALF = 31
_MASK = (1 << _HALF) - 1
_ROUNDS = 8


def pseudonym(col: str, kind: str, secret: bytes) -> Column:
    """A positive number in place of an integer key; NULL stays NULL.

    A keyed permutation of all numbers of 62 bits (a Feistel network), so different keys of one kind never share a pseudonym and no
    table of keys is needed. Keys of different ``kind`` are unrelated. A key below 0 or from 2**62 on stops the job.
    The query plan holds a value derived from the secret: keep event logs of such jobs private.
    """
    own = F.lit(hmac.new(secret, kind.encode(), hashlib.sha256).hexdigest())
    key = F.col(col).cast("long")
    outside = F.raise_error(F.lit(f"{col}: key outside 0 to 2**62 - 1")).cast("long")
    key = F.when((key < 0) | (key >= 1 << 2 * _HALF), outside).otherwise(key)

    def mixed(halves: Column, number: Column) -> Column:
        text = F.concat_ws(":", own, number.cast("string"), halves["right"].cast("string"))
        digest = F.conv(F.substring(F.sha2(text, 256), 1, 8), 16, 10).cast("long")
        return F.struct(halves["right"].alias("left"), halves["left"].bitwiseXOR(digest.bitwiseAND(F.lit(_MASK))).alias("right"))

    start = F.struct(F.shiftright(key, _HALF).alias("left"), key.bitwiseAND(F.lit(_MASK)).alias("right"))
    return F.aggregate(F.array(*[F.lit(n) for n in range(_ROUNDS)]), start, mixed,
                       lambda h: F.shiftleft(h["left"], _HALF).bitwiseOR(h["right"]) + 1)
