"""Declared schemas of the feeds and of every stored table.

Feeds are delivered as raw text: each value column is a string, followed by
the landing columns that say which file and line a record came from. The
``FeedSpec`` of each feed records which columns are typed (and how they are
parsed), the declared text lengths, and the column holding the record key.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import types as T

LANDING_FIELDS = [
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("delivery_date", T.DateType()),
    T.StructField("landed_at", T.TimestampType()),
]
LANDING_COLUMNS = [f.name for f in LANDING_FIELDS]


@dataclass(frozen=True)
class FeedSpec:
    """What a delivered feed looks like and how its fields are checked."""

    name: str
    value_columns: tuple[str, ...]
    key_column: str
    #: column -> parser kind (``date``, ``money``, ``rate``, ``whole``)
    typed: dict[str, str] = field(default_factory=dict)
    #: column -> longest allowed text, in characters after trimming
    lengths: dict[str, int] = field(default_factory=dict)

    @property
    def schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, T.StringType()) for c in self.value_columns] + LANDING_FIELDS
        )


# Declared text lengths: ids 20, product 50, legal name 200, sector 100, codes 2.
TERM_LOAN_FEED = FeedSpec(
    name="term_loan_feed",
    value_columns=("loan_id", "account_id", "customer_id", "origination_date",
                   "loan_product", "loan_amount", "interest_rate", "term_months"),
    key_column="loan_id",
    typed={"origination_date": "date", "loan_amount": "money",
           "interest_rate": "rate", "term_months": "whole"},
    lengths={"loan_id": 20, "account_id": 20, "customer_id": 20, "loan_product": 50},
)

FACILITY_FEED = FeedSpec(
    name="facility_feed",
    value_columns=("facility_id", "acct_id", "customer_id", "open_date",
                   "product_type", "credit_limit", "utilized_amount"),
    key_column="facility_id",
    typed={"open_date": "date", "credit_limit": "money", "utilized_amount": "money"},
    lengths={"facility_id": 20, "acct_id": 20, "customer_id": 20, "product_type": 50},
)

CUSTOMER_FEED = FeedSpec(
    name="customer_feed",
    value_columns=("cust_code", "company_name", "sector", "nation", "st"),
    key_column="cust_code",
    typed={},
    lengths={"cust_code": 20, "company_name": 200, "sector": 100, "nation": 2, "st": 2},
)

FEEDS = {spec.name: spec for spec in (TERM_LOAN_FEED, FACILITY_FEED, CUSTOMER_FEED)}

COUNTRY_LOOKUP = T.StructType([
    T.StructField("country_cd", T.StringType()),
    T.StructField("country_name", T.StringType()),
])

STATE_LOOKUP = T.StructType([
    T.StructField("country_cd", T.StringType()),
    T.StructField("country_name", T.StringType()),
    T.StructField("state_cd", T.StringType()),
    T.StructField("state_name", T.StringType()),
])

MONEY = T.DecimalType(15, 2)
RATE = T.DecimalType(5, 4)
AUDIT = [
    T.StructField("batch_date", T.DateType()),
    T.StructField("ingestion_ts", T.TimestampNTZType()),
]

#: Structured term loans (``sys_a_loan_trans``), one row per loan.
SYS_A = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("origination_date", T.DateType()),
    T.StructField("loan_product", T.StringType()),
    T.StructField("loan_amount", MONEY),
    T.StructField("interest_rate", RATE),
    T.StructField("term_months", T.IntegerType()),
] + AUDIT)

#: Structured facilities (``sys_b_loan_trans``), conformed to the loan schema.
SYS_B = T.StructType([
    T.StructField("loan_id", T.StringType()),
    T.StructField("account_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("origination_date", T.DateType()),
    T.StructField("loan_product", T.StringType()),
    T.StructField("loan_amount", MONEY),
    T.StructField("utilized_amount", MONEY),
    T.StructField("interest_rate", RATE),
    T.StructField("term_months", T.IntegerType()),
] + AUDIT)

LOAN_COLUMNS = [f.name for f in SYS_B.fields]
TERM_COLUMNS = [f.name for f in SYS_A.fields]

CUSTOMER_DEMOGRAPHICS = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_industry", T.StringType()),
    T.StructField("customer_country_cd", T.StringType()),
    T.StructField("customer_state_cd", T.StringType()),
] + AUDIT)
CUSTOMER_COLUMNS = [f.name for f in CUSTOMER_DEMOGRAPHICS.fields]

TBL_LOAN_COLUMNS = ["loan_id", "origination_date", "loan_product", "exposure_amount",
                    "utilized_amount", "interest_rate", "term_months", "batch_date",
                    "ingestion_ts"]
TBL_ACCOUNT_LOAN_COLUMNS = ["account_id", "loan_id", "origination_date", "batch_date",
                            "ingestion_ts"]
TBL_ACCOUNT_COLUMNS = ["account_id", "customer_id", "batch_date", "ingestion_ts"]
TBL_CUSTOMER_COLUMNS = ["customer_id", "customer_name", "customer_industry",
                        "customer_state_cd", "customer_state_name", "customer_country_cd",
                        "customer_country_name", "ingestion_ts"]
REPORT_COLUMNS = ["origination_month", "us_region", "industry", "loan_product", "loan_count",
                  "total_exposure", "avg_exposure", "unique_customers", "batch_date",
                  "ingestion_ts"]

#: How delivered text is parsed into each typed column of a structured table.
PARSED_AS = {T.DateType(): "date", MONEY: "money", RATE: "rate", T.IntegerType(): "whole"}

#: Canonical column -> delivered column, per feed.
TERM_LOAN_MAPPING = {c: c for c in TERM_LOAN_FEED.value_columns}
FACILITY_MAPPING = {"loan_id": "facility_id", "account_id": "acct_id", "customer_id": "customer_id",
                    "origination_date": "open_date", "loan_product": "product_type", "loan_amount": "credit_limit",
                    "utilized_amount": "utilized_amount"}
CUSTOMER_MAPPING = {"customer_id": "cust_code", "customer_name": "company_name", "customer_industry": "sector",
                    "customer_country_cd": "nation", "customer_state_cd": "st"}

#: Source system names carried by rows of each loan feed.
SOURCE_SYSTEMS = {"term": "loan_sys_a", "facility": "loan_sys_b"}


@dataclass(frozen=True)
class LendingSystem:
    """A further lending system, described by where it delivers each canonical column.

    Its feeds carry raw text values and the landing columns. Rows are tagged
    with ``name`` and stored in ``<name>_trans``. A loan's exposure is its
    ``loan_amount``; by drawn amounts it is ``utilized_amount``, if the system
    delivers that.
    """

    name: str
    #: canonical loan column -> delivered column of the loan feed
    loan_columns: Mapping[str, str]
    #: canonical customer column -> delivered column of the client feed
    client_columns: Mapping[str, str]

    def __post_init__(self):
        if self.name in SOURCE_SYSTEMS.values():
            raise ValueError(f"{self.name!r} is the name of another lending system")
        for columns, known, key in ((self.loan_columns, LOAN_COLUMNS, "loan_id"),
                                    (self.client_columns, CUSTOMER_COLUMNS, "customer_id")):
            if unknown := set(columns) - set(known[:-len(AUDIT)]):
                raise ValueError(f"{self.name}: not canonical columns: {sorted(unknown)}")
            if key not in columns:
                raise ValueError(f"{self.name}: nothing is mapped to {key}")

    @property
    def table(self) -> str:
        return f"{self.name}_trans"
