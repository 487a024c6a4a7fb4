"""Tests for key, column and SCD Type 2 version constraints."""

from datetime import date, datetime

import pytest

from tallyhouse.errors import ConstraintError
from tallyhouse.operators.constraints import (
    column_report,
    key_report,
    validate_constraints,
    version_report,
)
from tests.comparison import rows_of

EXTREME_IDS = [-(2**63), -65, -64, -1, 0, 1, 63, 64, 127, 2**63 - 1]


def test_unique_ids_pass_at_block_boundaries(spark):
    df = spark.createDataFrame([(value,) for value in EXTREME_IDS], "id bigint")
    assert validate_constraints(df, "t", ["id"], ["id"]) == len(EXTREME_IDS)
    assert validate_constraints(df.limit(0), "t", ["id"], ["id"]) == 0


@pytest.mark.parametrize("repeated", [-(2**63), -1, 63])
def test_duplicate_id_counts_as_one_violation(spark, repeated):
    df = spark.createDataFrame(
        [(value,) for value in [*EXTREME_IDS, repeated, repeated]], "id bigint"
    )
    with pytest.raises(ConstraintError, match="t: 1 violation.* 'unique id'"):
        validate_constraints(df, "t", ["id"])


def test_composite_and_string_keys(spark):
    df = spark.createDataFrame([(1, "a"), (1, "A"), (2, "a")], "id int, code string")
    assert (
        validate_constraints(df, "t", ["id", "code"])
        == validate_constraints(df, "t", ["code", "id"])
        == 3
    )
    with pytest.raises(ConstraintError, match="unique code"):
        validate_constraints(df, "t", ["code"])


@pytest.mark.parametrize("column", ["id", "name", "at"])
def test_null_in_required_column_raises(spark, column):
    valid_row = {"id": 1, "name": "", "at": datetime(2013, 1, 1)}
    df = spark.createDataFrame(
        [valid_row, valid_row | {"id": 2, column: None}],
        "id bigint, name string, at timestamp_ntz",
    )
    with pytest.raises(ConstraintError) as exc_info:
        validate_constraints(df, "t", ["id"], list(valid_row))
    assert (exc_info.value.rule, exc_info.value.violations) == (f"required {column}", 1)


def test_reports_return_zero_counts_for_empty_table(spark):
    empty_df = spark.createDataFrame([], "id bigint, name string")
    assert rows_of(key_report(empty_df, ["id"])) == [(0, 0, 0, 0, None, True)]
    assert rows_of(column_report(empty_df, ["name"], {"name": 3})) == [
        ("name", "length", 0, 0, None),
        ("name", "required", 0, 0, None),
    ]


def test_version_report_distinguishes_overlaps_from_empty_intervals(spark):
    def make_version(key, start_day, end_day, is_current=False):
        return key, date(2013, 1, start_day), date(2013, 1, end_day), is_current

    versions = spark.createDataFrame(
        [
            *[
                make_version("sound", 1, 4),
                make_version("sound", 5, 4),
                make_version("sound", 5, 31, True),
            ],
            *[make_version("touching", 1, 5), make_version("touching", 5, 31, True)],
            *[
                make_version("enclosing", 1, 20),
                make_version("enclosing", 5, 4),
                make_version("enclosing", 9, 9),
            ],
            *[make_version("copied", 1, 31, True)] * 2,
        ],
        "id string, valid_from date, valid_to date, is_current boolean",
    )
    assert rows_of(version_report(versions, "id")) == [(4, 10, 1, 3, 2, False)]
    assert version_report(versions.filter("id = 'sound'"), "id").first().passed
