"""Tests for permuting column values across rows. All data is synthetic."""

import re

from tiercast.operators.ranking import with_random_position
from tiercast.operators.splits import with_permuted_columns
from tiercast.schema import KEY


def test_permutation_matches_position_join_and_shuffles_values_once(spark, capsys):
    df = spark.range(700).selectExpr(f"id AS {KEY}", "nullif(id, 5) AS value")
    repeated_df = df.selectExpr("*", "explode(sequence(1, 4)) AS repeat_no")
    source_df = with_random_position(repeated_df, groups=["repeat_no"]).select(
        "position", "repeat_no", "value"
    )
    expected_df = source_df.join(
        with_random_position(df).select("position", KEY, "value"), "position"
    ).drop("position")
    permuted_df = with_permuted_columns(df, ["value"], 4)
    permuted_df.explain("formatted")
    assert (
        len(re.findall(r"\) Exchange\nInput .*permuted_value", capsys.readouterr().out))
        == 1
    )
    actual = permuted_df.collect()
    assert len(actual) == 4 * 700 and set(map(tuple, actual)) == set(
        map(tuple, expected_df.collect())
    )
