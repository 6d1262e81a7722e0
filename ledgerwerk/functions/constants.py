"""Domain constants of the ledger data model."""

import datetime as dt

# Account sides as stored in char_type: Cyrillic A (U+0410, asset) and Cyrillic Pe
# (U+041F, liability).  Latin "A" is not a valid side.
SIDE_ASSET = "А"
SIDE_LIABILITY = "П"

# Currency codes of rouble accounts; every other non-NULL code is a foreign currency.
ROUBLE_CODES = ("810", "643")

# Default dates of the shipped ledger: opening snapshot day and the daily mart range.
SEED_DAY = dt.date(2017, 12, 31)
MART_LO = dt.date(2018, 1, 1)
MART_HI = dt.date(2018, 3, 31)

# Money and rate types of the detail layer and the marts.
MONEY = "decimal(23,8)"
RATE = "decimal(14,8)"
WIDE_MONEY = "decimal(33,8)"

# Names under which jobs record themselves in the load log.
TURNOVER_TABLE = "DM.DM_ACCOUNT_TURNOVER_F"
BALANCE_TABLE = "DM.DM_ACCOUNT_BALANCE_F"
REPORT_TABLE = "DM.DM_F101_ROUND_F"
REPORT_COPY_TABLE = "DM.DM_F101_ROUND_F_V2"
