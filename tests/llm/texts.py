"""Synthetic documents and assertion helpers for the corpus tests."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame

CLASHING_NAMES = """
    document facts hash line place owner data measures fingerprint leader n count size shard slot
    spans kept removed value path probability features host rule content payload original _key_hash
""".split()

_SYLLABLES = (
    "an ble co der en fü ga hin io ka lé mu nor os pa qui ro sta tu ven".split()
)


def make_prose(seed: int, n_words: int) -> str:
    """Generate a sentence of synthetic words. Outputs for different seeds share no long substring."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )
    return " ".join(words).capitalize() + "."


# Nulls, blanks, special characters, a very long text, duplicate rows, and null or duplicate ids.
EDGE_CASE_DOCUMENTS = [
    (901, None),
    (902, ""),
    (903, " \t\r\n\n\v\f "),
    (904, "One"),
    (905, "ÉCOLE\u00a0İstanbul \u2028 日本語 🙂 a\0b\r\nSecond\x1fline"),
    (906, "\n".join(make_prose(seed, 200) for seed in range(1000, 1150))),
    (907, make_prose(907, 90)),
    (907, make_prose(907, 90)),
    (908, make_prose(1908, 60)),
    (908, make_prose(2908, 60)),
    (None, make_prose(909, 60)),
    (None, make_prose(910, 60)),
    (None, None),
    (-(2**63), make_prose(911, 60)),
]


def assert_rows(actual_df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that the DataFrame has exactly the expected rows, including duplicates, in any order."""
    actual = Counter(map(tuple, actual_df.collect()))
    expected = Counter(expected_rows)
    assert (
        actual == expected
    ), f"unexpected: {str(actual - expected):.900}; missing: {str(expected - actual):.900}"


def assert_extra_columns_preserved(result_df: DataFrame, input_df: DataFrame) -> None:
    """Assert that the result has the input's columns and types, with extra column values unchanged."""
    assert result_df.dtypes == input_df.dtypes
    assert_rows(result_df.select(*CLASHING_NAMES).distinct(), [tuple(CLASHING_NAMES)])
