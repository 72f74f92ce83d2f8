"""Test that scanning flat token files for separators recovers each document's length."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from brewflow.llm.token_counts import count_tokens, list_token_files
from tests.helpers import assert_rows_equal


@pytest.mark.parametrize(("token_bytes", "block_tokens"), [(2, 1), (4, 7), (2, 2**21)])
def test_round_trip_at_any_block_size(spark, tmp_path, token_bytes, block_tokens):
    rng = random.Random(block_tokens)
    separator = 0x0101
    expected = []
    # When adjacent, these two tokens contain the separator's byte sequence at an unaligned offset.
    content_tokens = [0x0100, 0x0001]
    for name, is_truncated in (("whole", False), ("cut off 100%", True)):
        lengths = [0, 0, 6, 7, 1_500, *[rng.randrange(20) for _ in range(40)], 9]
        tokens = [
            token
            for length in lengths
            for token in (*rng.choices(content_tokens, k=length), separator)
        ]
        content = np.array(tokens, f"<u{token_bytes}").tobytes()
        (tmp_path / name).write_bytes(content[:-1] if is_truncated else content)
        starts = accumulate((length + 1 for length in lengths), initial=0)
        for ordinal, (length, start) in enumerate(zip(lengths, starts)):
            expected.append(
                (
                    is_truncated,
                    ordinal,
                    start,
                    length,
                    not is_truncated or ordinal < len(lengths) - 1,
                )
            )
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), separator, token_bytes, block_tokens
    )
    assert_rows_equal(
        counts_df.withColumn("path", ~F.col("path").endswith("whole")), expected
    )


def test_file_listing_edge_cases(spark, tmp_path):
    (tmp_path / "one").write_bytes(bytes([5, 5, 5]))
    path = str(tmp_path / "one")
    file_rows = [
        (path, 3, 1),
        (path, 3, 2),
        (None, 3, 3),
        (path, None, 4),
        (str(tmp_path / "empty"), 0, 5),
    ]
    files_df = spark.createDataFrame(file_rows, "path string, length long, block int")
    assert_rows_equal(
        count_tokens(files_df, separator=0, token_bytes=1), [(path, 0, 0, 3, False)]
    )
    assert count_tokens(files_df.limit(0), separator=0).collect() == []
    with pytest.raises(ValueError, match="must fit"):
        count_tokens(files_df, separator=256, token_bytes=1)
