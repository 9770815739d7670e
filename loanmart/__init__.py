"""loanmart: loan-portfolio ELT on Spark.

Conforms two loan feeds (term loans and revolving facilities) and a customer
feed into structured tables, masters them into curated loan, account and
customer tables, gates each layer on declarative data-quality checks and
publishes a monthly lending report. Every step is a DataFrame plan; the
entry points for whole jobs live in :mod:`loanmart.jobs`.
"""

from loanmart.plans.mart import LoanMart, RunParams

__all__ = ["LoanMart", "RunParams"]
