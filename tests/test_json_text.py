"""Telling texts that are one JSON object from all others."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from velodata.functions.columns import is_json_object_text, whole_json
from velodata.session import prepare

# Texts made up for the test, some of them broken on purpose.
CASES = [('{"a": 1}', True), (' {"a": {"b": [1]}} \n', True), ('{"a": 1, "a": 2}', True), ("{}", True),
         ('{"a": 1} trailing', False), ('{"a": 1}{"a": 2}', False), ('{"a": 1}, {"a": 2}', False), ('{"a": 1}, null', False),
         ('{"a": 1', False), ("[1]", False),
         ('"{}"', False), ("null", False), ("", False)]


@pytest.mark.parametrize("text,expected", CASES)
def test_only_a_whole_object_counts(spark, text, expected):
    df = prepare(spark).createDataFrame([(text,)], "t string")
    assert df.select(F.coalesce(is_json_object_text(F.col("t"), whole_json(F.col("t"))), F.lit(False))).first()[0] is expected
