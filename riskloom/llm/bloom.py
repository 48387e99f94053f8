"""A blocked Bloom filter (Putze et al. 2007) stored as a table, built and applied using only DataFrame functions.

All bits for a key are in one 64-bit slot, so a membership test is a single lookup in a broadcast table.
"""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

from riskloom.llm.columns import make_unique_column_name

# Caps the size of the broadcast table. Exceeding its key capacity only raises the false positive rate.
MAX_SLOTS = 2**20
KEYS_PER_SLOT = 4
BITS_PER_KEY = 5
SLOT_BITS = 64
BIT_INDEX_WIDTH = 6


def apply_bloom_filter(
    df: DataFrame, keys: DataFrame, column: str, max_slots: int = MAX_SLOTS
) -> DataFrame:
    """Keep rows whose 64-bit hash in ``column`` is in the materialized ``keys``; the false positive rate is about 0.5%.

    ``df`` is not shuffled, so this cheaply prunes most of the input to a join with many keys. Null hashes never match.
    """
    n_slots = min(max_slots, max(1, math.ceil(keys.count() / KEYS_PER_SLOT)))
    key = col(column)
    slot = shiftrightunsigned(key, BIT_INDEX_WIDTH * BITS_PER_KEY) % n_slots
    bit_positions = [
        shiftright(key, BIT_INDEX_WIDTH * i).bitwiseAND(SLOT_BITS - 1).cast("int")
        for i in range(BITS_PER_KEY)
    ]
    key_bits = [
        call_function("shiftleft", lit(1).cast("bigint"), pos) for pos in bit_positions
    ]
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), key_bits)

    slot_col = make_unique_column_name(df, "slot")
    bits_col = make_unique_column_name(df, "bits")
    slots = keys.groupBy(slot.alias(slot_col)).agg(bit_or(mask).alias(bits_col))
    might_contain = (slot == col(slot_col)) & (col(bits_col).bitwiseAND(mask) == mask)
    return df.join(broadcast(slots), might_contain, "left_semi")
