"""Stream upserts over landed files, with restarts."""

from __future__ import annotations

import datetime as dt

from loanmart import schemas
from loanmart.plans import structured
from loanmart.sources import TableStore
from loanmart.streaming import run_loan_upsert_stream, upsert_state

from rows import term_row


def newest_by_loan(rows):
    best = {}
    for r in rows:
        order = (r[10], r[11], r[8], r[9])
        if r[0] is not None and (r[0] not in best or order > best[r[0]][0]):
            best[r[0]] = (order, r)
    return {k: v[1][5] for k, v in best.items()}


# Made-up deliveries: three loans re-delivered over ten days, one day replayed.
DELIVERIES = [[term_row(f"L-A-00000000000{i % 3}", "ACC-000000000001", "CUST-000000000001", day,
                        amount=f"{day}{i}000.00", line=2 + i) for i in range(3 if day % 2 else 2)]
              for day in range(1, 11)]


def test_file_stream_resumes_from_its_checkpoint(spark, tmp_path):
    landing, root = str(tmp_path / "landing"), str(tmp_path / "state")
    seen = []
    for wave in (DELIVERIES[:6], DELIVERIES[6:]):
        for rows in wave:
            spark.createDataFrame(rows, schemas.TERM_LOAN_FEED.schema).coalesce(1) \
                .write.mode("append").parquet(landing)
            seen += rows
        run_loan_upsert_stream(spark, landing, "term_loan_feed", root,
                               max_files_per_trigger=1)
        got = {r["loan_id"]: str(r["loan_amount"])
               for r in upsert_state(spark, root, "sys_a_loan_trans", "loan_id", schemas.TERM_COLUMNS).collect()}
        assert got == newest_by_loan(seen)
    batch = structured.load_loan_batches(
        structured.conform_term_loans(spark.createDataFrame(seen, schemas.TERM_LOAN_FEED.schema)),
        None, schemas.TERM_COLUMNS)
    streamed = upsert_state(spark, root, "sys_a_loan_trans", "loan_id", schemas.TERM_COLUMNS)
    assert sorted(map(tuple, batch.collect())) == sorted(map(tuple, streamed.collect()))
    assert dt.date(2025, 1, 10) in {r["batch_date"] for r in streamed.collect()}
    assert sorted(map(tuple, TableStore(spark, root).read("sys_a_loan_trans").collect())) == sorted(map(tuple, batch.collect()))
