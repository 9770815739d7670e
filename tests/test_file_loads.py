"""Files loaded as they land, in several loads, against one load and against a plain replay."""

from __future__ import annotations

import random

from loanmart import schemas
from loanmart.plans import file_loads
from loanmart.sources import TableStore

from compare import assert_same, data_dir
from loanmart import jobs
from rows import landed, term_feed, term_row


def replay(rows):
    """Each file in landing order, record by record: the ledger's counts and the final amounts."""
    files, stored, ledger = {}, {}, {}
    for r in rows:
        files.setdefault((r[11], r[8]), []).append(r)
    for (_, name), records in sorted(files.items()):
        ledger[name] = [0, 0, 0]
        last = {r[0].strip(): r for r in sorted(records, key=lambda r: r[9]) if r[0] and r[0].strip()}
        for key, r in last.items():
            effect = 0 if key not in stored else 1 if stored[key][10] <= r[10] else 2
            ledger[name][effect] += 1
            if effect < 2:
                stored[key] = r
    return ledger, {key: r[5] for key, r in stored.items()}


def test_files_load_once_in_any_number_of_loads(spark, tmp_path):
    # Made-up deliveries; every third file lands days after its date.
    draw = random.Random(6)
    rows = []
    for day in range(1, 13):
        arrives = landed(day + (draw.randint(1, 6) if day % 3 == 0 else 0), 20 + day % 3)
        for line in range(2, 2 + draw.randint(1, 5)):
            row = term_row(draw.choice(["L1", "L2", "L3 ", "L4", " ", None]), "ACC-1", "CUST-1", day, f"{draw.randint(1, 9)}00.00", line=line)
            rows.append((*row[:11], arrives))
    ledger, amounts = replay(rows)
    assert sum(n[2] for n in ledger.values()) > 2
    store = TableStore(spark, str(tmp_path))
    for until in (5, 10, 10, 31):  # the third load finds nothing new
        found = file_loads.load_new_files(store, {"term_loan_feed": term_feed(spark, [r for r in rows if r[11] < landed(until)] * 2)})
    assert {r.source_file: [r.new_keys, r.replaced_keys, r.outdated_keys] for r in found.collect()} == ledger
    assert found.count() == len(ledger)
    assert {r.loan_id: str(r.loan_amount) for r in store.read("sys_a_loan_trans").collect()} == amounts


def test_loaded_tables_equal_those_of_the_other_loads(spark):
    folder = data_dir("sf0.001")
    assert_same(jobs.file_ledger_load(spark, folder), folder, file_loads.FILE_LEDGER_SQL)
    store = jobs._current[0].store
    for table, job in (("sys_a_loan_trans", jobs.term_loan_structured_load), ("sys_b_loan_trans", jobs.facility_structured_load),
                       ("latest_customer", jobs.latest_customer)):
        loaded = store.read(table).select(*schemas.CUSTOMER_COLUMNS if table == "latest_customer" else store.read(table).columns)
        assert sorted(map(str, loaded.collect())) == sorted(map(str, job(spark, folder).select(*loaded.columns).collect()))
