"""CSV at the edges: delivered files read by header name, exports counted as written."""

from __future__ import annotations

import datetime as dt

import pytest
from loanmart.plans import deliveries
from loanmart.sources import read_delivered_csv, read_feed

# Made-up customer records, padded and with an embedded line break.
RECORDS = [(" CUST-000000000001 ", "Alia Mills", "Utilities", "NR", "AA"),
           ("CUST-000000000002", "Brenland\nTools", None, "NR", " bd")]


def write_csv(folder, name, text):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text(text, newline="")


def test_columns_go_by_each_files_header(spark, tmp_path):
    # Made-up companies; the second file orders its columns differently and has one more.
    write_csv(tmp_path, "in/2025-01-01/a.csv", 'cust_code,company_name,sector,nation,st\nC1,"Alia ""A"", Mills",Retail,NR,AA\n"C2\r\n",,"",NR,\n')
    write_csv(tmp_path, "in/2025-01-02/b c+d.csv", '\ufeffst,sector,note,company_name,cust_code,nation\r\nBD,Utilities,x,"Brenland\r\nTools",C3,NR\r\n')
    write_csv(tmp_path, "in/2025-01-02/unlogged.csv", "half a fi")
    landed = dt.datetime(2025, 1, 3, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([("in/2025-01-01/a.csv", dt.date(2025, 1, 1), landed), ("in/2025-01-02/b c+d.csv", dt.date(2025, 1, 2), landed)],
                                "source_file string, delivery_date date, landed_at timestamp")
    for _ in range(2):  # landing the files again replaces their dates
        deliveries.land_csv(spark, str(tmp_path), {"customer_feed": "in"}, log, str(tmp_path / "tables"))
    rows = read_feed(spark, str(tmp_path / "tables"), "customer_feed").collect()
    assert {(r.source_file, r.line_no, r.delivery_date.day): (r.cust_code, r.company_name, r.sector, r.nation, r.st) for r in rows} == {
        ("in/2025-01-01/a.csv", 2, 1): ("C1", 'Alia "A", Mills', "Retail", "NR", "AA"),
        ("in/2025-01-01/a.csv", 3, 1): ("C2\r\n", None, None, "NR", None),
        ("in/2025-01-02/b c+d.csv", 2, 2): ("C3", "Brenland\nTools", "Utilities", "NR", "BD")}
    assert len(rows) == 3


def test_missing_column_stops_the_load(spark, tmp_path):
    write_csv(tmp_path, "customers.csv", "cust_code,sector,nation,st\nCUST-000000000001,Utilities,NR,AA\n")
    with pytest.raises(Exception, match="customers.csv has no column company_name"):
        read_delivered_csv(spark, str(tmp_path), "customer_feed").collect()


def test_headers_are_searched_once_per_file(spark, tmp_path):
    (tmp_path / "customers.csv").write_text("cust_code,company_name,sector,nation,st\nC1,Made-up Ltd,Retail,NR,AA\n")
    feed = read_delivered_csv(spark, str(tmp_path), "customer_feed")
    assert "array_contains" not in feed._jdf.queryExecution().optimizedPlan().toString()
    assert [r.company_name for r in feed.collect()] == ["Made-up Ltd"]
