"""Column lists of the record model."""

from __future__ import annotations

# The 23 item columns in delivery order (header of the CSV snapshot, keys of the JSON payload).
ITEM_COLUMNS = (
    "property_address", "property_street", "property_state", "property_city", "property_zip",
    "case_number", "auction_status", "sale_amount", "auction_state", "sold_to", "current_address",
    "full_name", "first_name", "last_name", "alternate_defendant_1", "alternate_defendant_2",
    "grantor", "auction_link", "auction_date", "final_judgment_amount", "parcel_id",
    "assessed_value", "county",
)

# Columns a seed list must have.
SEED_REQUIRED_COLUMNS = ("url", "mapwise")
# Their names in a seed list that comes as CSV.
SEED_CSV_COLUMNS = ("URL", "mapwise")
