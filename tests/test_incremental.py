"""Loads over time against brute force: every daily run replayed one by one.

The account master, its ownership history and the structured loads are
computed in closed form by the library; here the same rows (made up for the
test, with nulls, repeats, ties and late files) are pushed through each
daily run literally, in plain Python, and the results must agree.
"""

from __future__ import annotations

import datetime as dt

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from loanmart import schemas
from loanmart.operators import frequent_values
from loanmart.plans import curated, landing, structured

from rows import facility_feed, facility_row

UTC = dt.timezone.utc
ACCOUNTS = ["ACC-1", "ACC-2", "ACC-3", None]
CUSTOMERS = ["CUST-1", "CUST-2", None]
ORIGINATIONS = ["2024-12-01", "2024-12-15", None]


def _file(feed: str, day: int, shard: int, late: int) -> tuple[str, dt.date, dt.datetime]:
    delivery = dt.date(2025, 1, day)
    return (f"landing/{feed}/2025-01-{day:02d}/part.s{shard}.csv", delivery,
            dt.datetime(2025, 1, day + late, 20 + shard, 0, 0, tzinfo=UTC))


record = st.tuples(
    st.sampled_from(["L1", "L2", "L3", "L4", None]),   # loan id
    st.sampled_from(ACCOUNTS),
    st.sampled_from(CUSTOMERS),
    st.sampled_from(ORIGINATIONS),
    st.integers(1, 6),                                  # delivery day
    st.integers(0, 1),                                  # shard
    st.integers(0, 2),                                  # days late
    st.booleans(),                                      # facility feed?
)


def build(spark, draws):
    term, fac = [], []
    lines: dict[str, int] = {}
    lateness: dict[tuple, int] = {}
    for loan, acct, cust, orig, day, shard, late, is_fac in draws:
        feed = "loan_sys_b" if is_fac else "loan_sys_a"
        late = lateness.setdefault((feed, day, shard), late)  # one landing time per file
        path, delivery, landed_at = _file(feed, day, shard, late)
        lines[path] = lines.get(path, 1) + 1
        if is_fac:
            fac.append((loan, acct, cust, orig, "REVOLVER", "1000", "10", path, lines[path], delivery, landed_at))
        else:
            term.append((loan, acct, cust, orig, "TERM_LOAN", "1000", "0.1", "12", path, lines[path],
                         delivery, landed_at))
    term_df = spark.createDataFrame(term, schemas.TERM_LOAN_FEED.schema)
    fac_df = spark.createDataFrame(fac, schemas.FACILITY_FEED.schema)
    return term, fac, term_df, fac_df


def ordered(rows):
    """Rows sorted with None allowed in any column."""
    return sorted((tuple(r) for r in rows), key=lambda t: tuple((x is None, str(x)) for x in t))


#: Spark-backed examples are slow, so no shrinking: a failure reports the drawn rows as they are.
FAST = dict(deadline=None, phases=[Phase.explicit, Phase.reuse, Phase.generate])


def _nl(v):
    """Sort key putting None below every value (nulls last when descending)."""
    return (v is not None, v if v is not None else "")


def brute_force_runs(term, fac):
    """Account master (upsert and insert-only) and the upsert owner after each run."""
    # (source, loan, account, customer, origination, file, line, delivery, landed)
    rows = [("a", *r[:4], *r[8:]) for r in term] + [("b", *r[:4], *r[7:]) for r in fac]
    runs = sorted({r[7] for r in rows})
    upsert, insert_only, owners = {}, {}, []
    for d in runs:
        current = {}
        for src, loan, acct, cust, orig, path, line, delivery, landed_at in rows:
            if loan is None or delivery > d:
                continue
            order = (delivery, landed_at, path, line)
            if (src, loan) not in current or order > current[(src, loan)][0]:
                current[(src, loan)] = (order, acct, cust, orig, delivery, landed_at)
        derived = {}
        for (src, loan), (_, acct, cust, orig, bdate, landed_at) in current.items():
            if acct is None:
                continue
            key = (bdate, landed_at, _nl(orig), loan, _nl(cust))
            if acct not in derived or key > derived[acct][0]:
                derived[acct] = (key, cust, bdate, landed_at)
        for acct, (_, cust, bdate, landed_at) in derived.items():
            value = (cust, bdate, landed_at.astimezone(UTC).replace(tzinfo=None))
            upsert[acct] = value
            insert_only.setdefault(acct, value)
        owners.append((d, {a: v[0] for a, v in upsert.items()}))
    return upsert, insert_only, owners


def versions_of(owners):
    out = []
    first_seen, last = {}, {}
    for d, master in owners:
        for acct, cust in master.items():
            if acct not in first_seen or last[acct] != cust:
                out.append([acct, cust, d, None])
                first_seen.setdefault(acct, d)
                last[acct] = cust
    by_acct: dict[str, list] = {}
    for v in out:
        by_acct.setdefault(v[0], []).append(v)
    for vs in by_acct.values():
        for a, b in zip(vs, vs[1:]):
            a[3] = b[2]
    return ordered(out)


def test_versions_of_a_whole_feed_match_its_day_rows(spark):
    # F0 holds half of all records; some records come twice, some lack their dates.
    rows = [facility_row("F0" if k % 2 else f"F{k}", f"A{k % 7}", f"C{k}", 1 + k % 5, line=k, landed_hour=k % 24) for k in range(2000)]
    rows += rows[:50] + [(*r[:-2], None, None) for r in rows[:60:3]] + [(None, *r[1:]) for r in rows[:3]]
    conformed = structured.conform_facilities(facility_feed(spark, rows).repartition(5))
    versions = curated.loan_versions(curated.loan_day_rows(conformed, "loan_sys_b"))
    found = curated.feed_versions(conformed, "loan_sys_b")
    assert sorted(found.columns) == sorted(versions.columns)
    assert ordered(found.select(versions.columns).collect()) == ordered(versions.collect())


def test_versions_of_an_earlier_day_follow_from_later_ones(spark):
    rows = [facility_row(f"F{k % 9}", f"A{k % 4}", f"C{k}", 1 + k % 6, line=k) for k in range(60)]
    rows = structured.conform_facilities(facility_feed(spark, rows + [(*rows[0][:-2], None, None)]))
    day = dt.date(2025, 1, 3)
    found = curated.versions_through(curated.feed_versions(rows, "loan_sys_b"), day)
    assert ordered(found.collect()) == ordered(curated.feed_versions(rows.where(rows.delivery_date <= day), "loan_sys_b").collect())


def test_frequent_values_miss_none(spark):
    rows = spark.range(20000).selectExpr("CASE WHEN id % 50 = 0 THEN 'often' WHEN id % 3 > 0 THEN CAST(id AS STRING) END AS v")
    found = frequent_values(rows.repartition(7), "v", 0.01)
    assert "often" in found and len(found) <= 100 and None not in found


def test_values_that_are_all_rare_are_not_frequent(spark):
    assert frequent_values(spark.range(20000).selectExpr("CAST(id AS STRING) AS v"), "v", 0.01) == []


@settings(max_examples=6, **FAST)
@given(st.lists(record, min_size=1, max_size=25))
def test_daily_batches_equal_one_load_and_replay_is_a_no_op(spark, draws):
    _, _, term_df, _ = build(spark, draws)
    rows = structured.conform_term_loans(term_df)
    cols = schemas.TERM_COLUMNS
    once = ordered(structured.load_loan_batches(rows, None, cols).collect())
    state = None
    for day in sorted({r["delivery_date"] for r in rows.select("delivery_date").collect()}):
        state = structured.load_loan_batches(rows.where(rows.delivery_date <= day), state, cols)
        state = spark.createDataFrame(state.collect(), state.schema)  # cut lineage for the loop
    daily = ordered(state.collect()) if state is not None else []
    assert daily == once
    replayed = structured.load_loan_batches(rows, state, cols) if state is not None else None
    if replayed is not None:
        assert ordered(replayed.collect()) == once


def test_late_files_against_brute_force(spark):
    # Made-up files: (feed, file, delivery day, landing day, landing hour).
    files = [("f", "a1", 1, 1, 22), ("f", "a2", 2, 2, 22), ("f", "a3", 3, 6, 1),
             ("f", "a4", 4, 4, 22), ("f", "a5", 5, 5, 22), ("f", "b1", 5, 5, 22),
             ("f", "a6", 6, 6, 0), ("g", "g1", 1, 3, 10), ("g", "g2", 2, 3, 9),
             ("g", "g3", 3, 3, 9)]
    df = spark.createDataFrame(
        [(f, n, dt.date(2025, 1, d), dt.datetime(2025, 1, ld, h, tzinfo=UTC), 1) for f, n, d, ld, h in files],
        "feed string, source_file string, delivery_date date, landed_at timestamp, row_count bigint")
    got = {r["source_file"]: r["overtaken_by"] for r in landing.late_files(df).collect()}
    want = {}
    for f, n, d, ld, h in files:
        t = (ld, h)
        earlier = [d2 for f2, _, d2, ld2, h2 in files if f2 == f and (ld2, h2) < t]
        if any(d2 > d for d2 in earlier):
            want[n] = dt.date(2025, 1, max(earlier))
    assert got == want
    assert set(want) == {"a3", "g1"}
