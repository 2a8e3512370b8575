"""Expected severity of rated texts: accuracy on ratings that were hidden, and odd texts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from riverbed.llm import severity


def test_hidden_ratings_are_predicted(spark, tmp_path):
    table = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "rated_texts.parquet"))
    hidden = F.pmod(F.xxhash64("text_id"), F.lit(10)) == 0
    table.withColumn("severity", F.when(~hidden, F.col("severity"))).write.parquet(f"{tmp_path}/rated_texts.parquet")
    found = severity.rated_text_severity(spark, str(tmp_path)).withColumnRenamed("severity", "expected")
    assert found.count() == table.count()
    rows = found.join(table.where(hidden & F.col("severity").isNotNull() & F.col("text").isNotNull()), "text_id").collect()
    rating, expected = (np.array([r[c] for r in rows], float) for c in ("severity", "expected"))
    assert len(rows) > 500 and ((expected - rating) ** 2).mean() <= 0.6 * rating.var()
    assert expected.min() >= 0 and expected.max() <= 3


@pytest.mark.parametrize("ratings, want", [([None, None], {None}), ([2, 2], {2.0}), ([0, 3], None)])
def test_odd_texts_and_ratings(spark, ratings, want):
    texts = ["mild words", "harsh words", "", None, "harsh words", "W*rds " * 5000, "harsh words"]  # made up
    rows = [(i, t, ratings[i] if i < 2 else None, 1.0) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "text_id long, text string, severity int, words double")
    found = {r.text_id: r.severity for r in severity.with_expected_severity(frame, severity.fit(frame)).collect()}
    assert found[3] is None and found[1] == found[4] == found[6]
    if want:
        assert {found[i] for i in (0, 1, 2, 5)} == want
    else:
        assert found[0] < found[1] and None not in [found[i] for i in (0, 1, 2, 5)]
    assert severity.with_expected_severity(frame.limit(0), severity.fit(frame.limit(0))).collect() == []
