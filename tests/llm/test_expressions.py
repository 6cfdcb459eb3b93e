"""Test the array expressions against pure Python equivalents."""

import operator
import random
from bisect import bisect_left
from functools import reduce

import pytest
from pyspark.sql import functions as F

from tripforge.llm.expressions import count_below, parity_bitmap


@pytest.fixture
def arrays(spark):
    """Return one sorted array per length from 0 to 150, including duplicate and negative values."""
    rng = random.Random(0)
    rows = [(sorted(rng.choices(range(-100, 100), k=length)),) for length in range(151)]
    return spark.createDataFrame(rows, "numbers array<int>").coalesce(1)


def test_parity_bitmap_matches_xor_for_all_lengths(arrays):
    for numbers, bitmap in arrays.select("numbers", parity_bitmap("numbers")).collect():
        assert bitmap % 2**64 == reduce(
            operator.xor, (1 << number % 64 for number in numbers), 0
        )


def test_count_below_matches_bisect_left_for_all_lengths(arrays):
    for numbers, count in arrays.select(
        "numbers", count_below(arrays.numbers, F.lit(7))
    ).collect():
        assert count == bisect_left(numbers, 7)
