"""Structured Streaming loads and audits over landed feed files."""

from loanmart.streaming.loads import (
    read_feed_stream,
    run_landing_audit_stream,
    run_late_file_alerts,
    run_loan_upsert_stream,
    run_customer_upsert_stream,
    stream_output,
    upsert_state,
)

__all__ = [
    "read_feed_stream",
    "run_landing_audit_stream",
    "run_late_file_alerts",
    "run_loan_upsert_stream",
    "run_customer_upsert_stream",
    "stream_output",
    "upsert_state",
]
