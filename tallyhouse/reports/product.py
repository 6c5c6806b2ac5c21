"""Product defaults used by the reports: plans, prices and endpoints."""

from __future__ import annotations

from tallyhouse.functions.rules import Like

FREE = "free"
STANDARD = "standard"
BUSINESS = "business"
PLANS = (FREE, STANDARD, BUSINESS)

# Dollars per month.
MONTHLY_PRICES = {STANDARD: 29, BUSINESS: 159}
# Credits per month.
CREDIT_ALLOWANCES = {FREE: 120, STANDARD: 5_000, BUSINESS: 50_000}
# Credits per call, keyed by URL without the query string.
CREDIT_COSTS = {
    "/api/google-search/search": 60,
    "/api/referring-domains/check": 2,
    "/api/link-monitor/check": 1,
    "/api/user-unlocks/unlock": 15,
}
DAILY_UNLOCK_CAP = 3

# URL patterns shared by several reports.
PRICE_SEARCH = Like("%/api/domains/search%")
CATALOGUE_LIST = Like("%/api/domains/list%")
UNLOCK = Like("%/user-unlocks/unlock%")
FILE_EXPORT = Like("%download-csv%", "%google-sheet%")
SHEET_EXPORT = Like("%google-sheet%")
PROJECT_REQUEST = Like("%project%")
PROJECT_LISTING = Like("/api/projects", "/api/projects?%")
WEB_SCAN_TOOL = Like("%/api/google-search%")
WEB_SCAN = Like("/api/google-search/search")

# URL patterns per feature. Viewing a tool's page is tracked separately from using the tool.
FEATURES = {
    "price_search": Like("/api/domains/search%"),
    "catalogue": Like("/api/domains/list%"),
    "details": Like("/api/tracking/resources-modal-open%"),
    "csv_export": Like("/api/domains/download-csv%"),
    "sheet_export": Like("/api/domains/google-sheet%"),
    "projects": Like("/api/projects%"),
    "favorites": Like("/api/favorite%"),
    "unlock_view": Like("/api/user-unlocks/my-unlocks%"),
    "unlock_action": Like("/api/user-unlocks/unlock%"),
    "web_scan_view": Like("/api/google-search/config/%"),
    "web_scan_action": Like("/api/google-search/search%"),
    "link_scan_view": Like("/api/referring-domains/list%"),
    "link_scan_action": Like("/api/referring-domains/check%"),
}
