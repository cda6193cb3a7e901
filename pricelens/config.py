"""Default parameters of the checks, sources and marts.

Every value is also a keyword argument of the operator that uses it.
"""

# Freshness limits in days for listing dates and index periods.
PRICE_MAX_AGE_DAYS = 21
INDEX_MAX_AGE_DAYS = 45

# Completeness: items expected on a collection date and the minimum share present.
EXPECTED_ITEMS = 124
MIN_COVERAGE_PCT = 90.0

# Maximum share of NULL sale prices on the newest date, in percent.
MAX_NULL_PCT = 10.0

# Valid index range (inclusive bounds).
INDEX_LOW = 30.0
INDEX_HIGH = 250.0

# Price anomaly rule: |current - previous| > k * interquartile range.
ANOMALY_IQR_K = 2.0

# Paging of the sources.
PRICE_PAGE_SIZE = 1000
INDEX_PAGE_SIZE = 1000
DAYS_PER_REQUEST = 30

# Index source: service, default table and cycle.
INDEX_SERVICE = "StatisticSearch"
INDEX_STAT_CODE = "901Y009"
INDEX_CYCLE = "M"
INDEX_KEY_PLACEHOLDER = "{api_key}"

# The validity text of an active catalog item contains this word ("since").
ACTIVE_MARKER = "이후"

# Probe item for finding the newest date with data.
PROBE_ITEM = "G01101"

# Backward search windows (days before "today", inclusive) for the newest date with data.
PROBE_WINDOWS = [(3, 2), (30, 2), (60, 30), (90, 60)]

# Source and check type under which catalog baselines are stored.
CATALOG_SOURCE = "KOSTAT"
CATALOG_CHECK_TYPE = "item_catalog"
FIELD_SOURCE = "ECOS"
FIELD_CHECK_TYPE = "field_presence"

# The fourteen fields of an index row, in the order the source sends them.
INDEX_FIELDS = [
    "STAT_CODE", "STAT_NAME",
    "ITEM_CODE1", "ITEM_NAME1", "ITEM_CODE2", "ITEM_NAME2",
    "ITEM_CODE3", "ITEM_NAME3", "ITEM_CODE4", "ITEM_NAME4",
    "UNIT_NAME", "WGT", "TIME", "DATA_VALUE",
]
