"""Where data comes from and where tables go."""

from orderlake.sources.contract import file_contract_report, required_columns_array
from orderlake.sources.feeds import Feeds, read_csv_raw, read_feeds
from orderlake.sources.tables import TableStore

__all__ = ["Feeds", "TableStore", "file_contract_report", "read_csv_raw", "read_feeds", "required_columns_array"]
