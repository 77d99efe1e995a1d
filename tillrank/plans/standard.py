"""Standard report parameters shared by the query plans."""

from tillrank.functions.days import DayRange

# Ranking limits: K stores, days or customers; M items in each of N stores.
K = 10
M = 3
N = 2

# Date range for the store and item reports: 1998-11-28 to 2001-12-24.
REPORT_DAYS = DayRange(2451146, 2452268)
# Date range for the top-revenue-days reports: 1999-08-01 to 2000-12-15.
BEST_DAYS = DayRange(2451392, 2451894)
# Valid sale dates: 1998-01-01 to 2003-06-24. Date keys outside this range are point-of-sale errors.
TRADING_DAYS = DayRange(2450815, 2452815)
# Model training period: all trading days through the end of the report period.
HISTORY = DayRange(TRADING_DAYS.start, REPORT_DAYS.end)

# The assortment report covers more stores and a longer date range: 1998-01-01 to 2002-02-09.
ASSORTMENT_STORES = 5
ASSORTMENT_DAYS = DayRange(2450815, 2452315)

YEAR_2000 = DayRange(2451545, 2451910)
YEAR_2001 = DayRange(2451911, 2452275)

ITEMS_PER_PART = 50

BOOTSTRAP_TRIALS = 200
SAMPLE_ONE_IN = 10
SAMPLE_SEED = 1
