"""Local frames and files that tasks write."""

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from orchard.sources import files


def test_a_local_frame_is_not_unpacked_into_rows(spark):
    n = 50_000
    frame = pd.DataFrame({"key": np.arange(n), "a.b": np.arange(n) / 8, "c.d": np.where(np.arange(n) % 2, "odd", "even")})
    tracemalloc.start()
    try:
        df = files.from_local(spark, frame)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 100 * n
    assert df.dtypes == [("key", "bigint"), ("a_b", "double"), ("c_d", "string")]
    pd.testing.assert_frame_equal(df.orderBy("key").toPandas(), frame.set_axis(["key", "a_b", "c_d"], axis=1), check_dtype=False)


def test_other_types_and_gaps_pass_through_a_local_frame(spark):
    frame = pd.DataFrame({"x": [1.5, np.nan], "t.u": ["a", None], "at": pd.to_datetime(["2025-01-01", "2025-01-02"])})
    assert files.from_local(spark, frame).dtypes == [("x", "double"), ("t_u", "string"), ("at", "timestamp")]
    first, second = files.from_local(spark, frame[["x", "t.u"]]).orderBy("x").collect()
    assert (first["x"], first["t_u"]) == (1.5, "a")
    assert np.isnan(second["x"]) and second["t_u"] is None


@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_a_file_is_created_at_a_path_as_spark_gives_it(tmp_path, scheme):
    with files.create(f"{scheme}{tmp_path}/with space é.txt") as out:
        out.write(b"text")
    assert (tmp_path / "with space é.txt").read_bytes() == b"text"
