"""Two versions of a table, with differences worked out by hand."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from loanmart.operators.compare import differing_values, unmatched_rows
from loanmart.plans import violations
from loanmart.plans.mart import LoanMart

from test_daily import CUSTOMERS, FACILITY, TERM, write_landing


def rows(spark, *values):
    return spark.createDataFrame(list(values), "id string, part int, name string, day string, at string").selectExpr(
        "id", "part", "name", "cast(day as date) day", "cast(at as timestamp_ntz) at")


def test_differences_by_hand(spark):
    a = rows(spark, ("x", 1, "Ann", "2025-01-02", "2025-01-02 03:04:05.1"), ("y", 1, None, None, None), ("z", 1, "same", None, None))
    b = rows(spark, ("x", 1, "ann", None, "2025-01-02 03:04:05"), ("y", 2, None, None, None), ("z", 1, "same", None, None))
    expected = {("x,1", "name", "Ann", "ann"), ("x,1", "day", "2025-01-02", None),
                ("x,1", "at", "2025-01-02 03:04:05.100000", "2025-01-02 03:04:05.000000"),
                ("y,1", "id,part", "y,1", None), ("y,2", "id,part", None, "y,2")}
    assert {tuple(r) for r in differing_values(a, b, ["id", "part"]).collect()} == expected
    assert {(k, c, y, x) for k, c, x, y in differing_values(b, a, ["id", "part"]).collect()} == expected
    assert differing_values(a, a, ["id", "part"]).collect() == []


def test_unmatched_rows_against_counting(spark):
    # Made-up rows: nulls, repeated rows and values that move to the next column.
    draw = random.Random(5)
    row = lambda: (draw.choice([None, *range(40)]), draw.choice([None, "a", "b"]), draw.choice([None, "a", "b"]))
    left = [row() for _ in range(300)]
    right = left[20:] + [(k, b, a) for k, a, b in left[:15]] + [left[30]] * 2
    draw.shuffle(right)
    a, b = (spark.createDataFrame(rows, "k int, x string, y string") for rows in (left, right))
    have, want = Counter(left), Counter(right)
    expected = {(*r, have[r], want[r]) for r in have | want if have[r] != want[r]}
    for ranges in (1, 7, 65_536):
        assert {tuple(r) for r in unmatched_rows(a, b, ["k"], ranges).collect()} == expected
    assert unmatched_rows(a, a.orderBy("y"), ["k"]).collect() == []
    moved = spark.createDataFrame([(1, "a", None)], a.schema), spark.createDataFrame([(1, None, "a")], a.schema)
    assert unmatched_rows(*moved, ["k"]).count() == 2


def test_a_curated_layer_left_behind(spark, tmp_path):
    landing = str(tmp_path / "landing")
    write_landing(spark, landing, TERM, FACILITY, CUSTOMERS)
    old, new = LoanMart(spark, landing, through=dt.date(2025, 1, 2)), LoanMart(spark, landing)
    found = violations.layer_row_differences(new.structured_loans(), old.tbl_loan(), old.tbl_account_loan()).collect()
    late = {r.loan_id for r in new.tbl_loan().collect()} - {r.loan_id for r in old.tbl_loan().collect()}
    assert late and {(r.table_name, r.loan_id, r.structured_rows, r.curated_rows) for r in found} == \
        {(table, loan, 1, 0) for table in ("tbl_loan", "tbl_account_loan") for loan in late}
    assert violations.layer_row_differences(new.structured_loans(), new.tbl_loan(), new.tbl_account_loan()).collect() == []
    old.release(), new.release()
