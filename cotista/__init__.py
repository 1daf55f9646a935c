"""Investment-fund analytics on PySpark: builds marts and reports from raw filings and ledgers."""

from cotista.plans.tables import Tables
from cotista.settings import Period, Settings
from cotista.storage.store import TableStore

__all__ = ["Period", "Settings", "TableStore", "Tables"]
