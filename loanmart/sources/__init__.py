"""Sources and sinks: feed readers, the versioned table store and CSV export."""

from loanmart.sources.feeds import read_feed, read_lookup, read_delivered_csv, table_path
from loanmart.sources.store import TableStore

__all__ = ["read_feed", "read_lookup", "read_delivered_csv", "table_path", "TableStore"]
