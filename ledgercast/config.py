"""Business constants and thresholds: codes, zones, products, labels and sizes."""

# Production codes. The first three together make up CSR revenue.
RENEWAL = "Renewal"
NEW_BUSINESS = "New business"
EXPANDED_SERVICES = "Expanded services"
UNKNOWN_PRODUCTION = "Unknown"
CSR_CODES = (RENEWAL, NEW_BUSINESS, EXPANDED_SERVICES)

# Policy duration that marks a line as non-recurring, regardless of product.
NON_RENEWING_DURATION = "non-renewing policy"

# Zones to forecast, the zone that must always be excluded, and the zone name prefix used in lookup tables.
SALES_ZONES = (
    "Central Zone",
    "Northeast Zone",
    "West Zone",
    "Southeast Zone",
    "ACS",
    "Florida Zone",
    "East Zone",
)
EXCLUDED_ZONE = "BM Bermuda"
ZONE_PREFIX = "ORG_"

# Codes, prefixes and suffixes used by the source systems.
HOME_COUNTRY = "US"
PLAN_CLIENT_SUFFIX = "-US"
DEPARTMENT_PREFIX = "D_"
PLACEHOLDER_COMPANY = "CN00000000"

# Product lines with dedicated renewal models; all others share one bucket.
MAIN_PRODUCTS = ("Casualty", "FINPRO", "Property", "Surety")
OTHER_PRODUCTS = "Others"
PRODUCT_BUCKETS = (*MAIN_PRODUCTS, OTHER_PRODUCTS)
PRODUCT_CSR_COLUMNS = {
    bucket: f"{bucket.lower()}_csr_revenue" for bucket in PRODUCT_BUCKETS
}

# Market segments that the models treat as separate categories.
MAIN_SEGMENTS = ("Corporate", "Risk Management")
OTHER_SEGMENT = "Other"

# Sentinel labels for missing values.
MISSING = "Missing"
MISSING_CLIENT = "missing_client"
UNKNOWN_ATTRIBUTE = "unknown"
UNKNOWN_PRODUCT = "Product Line Not Available"
OTHER_INDUSTRY = "Others"

# Labels for recurring and non-recurring revenue in the planning data.
RECURRING = "Recurring"
NON_RECURRING = "Non Recurring"

# Annual CSR revenue above which a client is classified as medium or large.
MEDIUM_CLIENT_REVENUE = 10_000
LARGE_CLIENT_REVENUE = 250_000

# Within a zone, products with fewer entities than this share one forecast cohort.
MIN_COHORT_ENTITIES = 200
OTHER_COHORT = "Other"

# Forecast levels, and the labels for forecasts that span zones or products.
NATIONAL_MODEL = "US Prediction"
ZONE_MODEL = "Zone Prediction"
COHORT_MODEL = "Product Zone Prediction"
ALL_ZONES = "All Zones"
ALL_LINES = "All Lines"

# Calendar years of history that the jobs process, including the current year.
HISTORY_YEARS = 5

# Features are considered redundant above this absolute Pearson correlation.
CORRELATION_LIMIT = 0.7

# An export missing more than this fraction of a stored month's lines is considered incomplete.
MAX_DROPPED_FRACTION = 0.1
