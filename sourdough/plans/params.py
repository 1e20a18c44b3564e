"""Default parameters of the jobs.

Every job takes its reporting instant explicitly; no job reads a clock.  The
defaults describe the close of the shop's recorded business period, so a job
run without arguments reports on the whole recorded history.
"""

from __future__ import annotations

from datetime import date, datetime

# Reporting instant and its business date.
AS_OF = datetime(2025, 12, 20, 12, 0, 0)
TODAY = AS_OF.date()

# First business day of the recorded history, where a full ledger replay starts.
HISTORY_START = date(2023, 1, 1)

# Stale date used by the default resumed replay.
RESUME_FROM = date(2025, 6, 1)

# Drill-down window of the default order selection.
SELECTED_DAYS = (date(2025, 12, 14), date(2025, 12, 20))

# Default purchase date range and vendor search text.
PURCHASE_RANGE = (date(2025, 12, 1), date(2025, 12, 20))
VENDOR_SEARCH = "trading"

# Month ends of the default stock valuation: January 2023 through November 2025.
MONTH_END_FIRST = date(2023, 1, 31)
MONTH_END_LAST = date(2025, 11, 30)
