"""Column names and fixed labels of the retention extract.

These are the names the jobs use by default; every operator also accepts
its columns as arguments, so nothing below is hard-wired into an operator.
"""

from __future__ import annotations

KEYS = ("customer_number", "brand_id")
LOADED_AT = "loaded_at"
HOUSEHOLD = "household_id"

# Household id that the geomarketing source uses for "no household matched".
NO_HOUSEHOLD_MATCH = 7000000000000000001

# The 11 model measures, in the order they enter clustering.
MODEL_MEASURES = (
    "times_customer",
    "tenure_months",
    "age",
    "has_feed_in",
    "live_contacts",
    "profile_filled",
    "online_visits",
    "consent",
    "loyalty",
    "orientation_score",
    "days_to_sign",
)

# Columns kept in the model snapshot before channel encoding, in snapshot order.
SNAPSHOT_MEASURES = (
    "tenure_months",
    "times_customer",
    "age",
    "has_feed_in",
    "live_contacts",
    "profile_filled",
    "online_visits",
    "consent",
    "loyalty",
    "orientation_score",
    "days_to_sign",
)

# The six known acquisition channels, compared exactly (case and spaces count).
CHANNEL_LEVELS = ("Face 2 Face", "Inbound", "Online", "Online Partners", "Outbound", "Retail")


def channel_dummy(level: str) -> str:
    """Snapshot column name of a channel level: 'Face 2 Face' -> 'channel_face_2_face'."""
    return "channel_" + level.lower().replace(" ", "_")


CHANNEL_DUMMIES = tuple(channel_dummy(level) for level in CHANNEL_LEVELS)

# The 17 clustering features: 11 measures and the six channel dummies.
MODEL_FEATURES = MODEL_MEASURES + CHANNEL_DUMMIES

SNAPSHOT_COLUMNS = KEYS + SNAPSHOT_MEASURES + CHANNEL_DUMMIES

# The four 0/1 flags the segment passport scores as numbers.
PASSPORT_FLAGS = ("has_feed_in", "profile_filled", "consent", "loyalty")

# The 15 household attributes of the geomarketing source, in table order.
EDM_ATTRIBUTES = (
    "edm_prov",
    "edm_hh_4geotyp",
    "edm_hh_lvnsfs2",
    "edm_hh_koopkr",
    "edm_hh_opleid2",
    "edm_hh_functie",
    "edm_hh_wontyp2",
    "edm_hh_won_eig",
    "edm_hh_zp_aanw",
    "edm_hh_mbewust",
    "edm_hh_e_type",
    "edm_hh_bs_srt",
    "edm_hh_b_spaar",
    "edm_hh_risavrs",
    "edm_hh_fintype",
)
EDM_PREFIX = "edm_"

# Label for a missing household attribute ("unknown").
UNKNOWN_LEVEL = "Onbekend"

# Band labels: missing, at most q25, at most q50, above q50.
TENURE_BAND_LABELS = ("Geen klant", "Net klant", "Medium lang klant", "Heel lang klant")
SIGNING_BAND_LABELS = ("Niet getekend?", "Vroeg getekend", "Gemiddeld getekend", "Laat getekend")

# Features of the one-brand distribution report (numeric part, by stored type
# after cleaning) and its text part.
REPORT_NUMERIC = (
    "tenure_months",
    "has_feed_in",
    "live_contacts",
    "profile_filled",
    "online_visits",
    "consent",
    "loyalty",
    "orientation_score",
    "days_to_sign",
    "edm_hh_koopkr",
    "edm_hh_mbewust",
    "edm_hh_b_spaar",
    "edm_hh_risavrs",
)
REPORT_TEXT = (
    "edm_prov",
    "edm_hh_4geotyp",
    "edm_hh_lvnsfs2",
    "edm_hh_opleid2",
    "edm_hh_functie",
    "edm_hh_wontyp2",
    "edm_hh_won_eig",
    "edm_hh_zp_aanw",
    "edm_hh_e_type",
    "edm_hh_bs_srt",
    "edm_hh_fintype",
)

# Quarantine rule names, in reporting order.
QUARANTINE_RULES = (
    "unknown_brand",
    "age_range",
    "negative_tenure",
    "negative_days_to_sign",
    "bad_orientation_score",
    "unknown_channel",
)
PLAUSIBLE_AGE = (16, 105)
ORIENTATION_RANGE = (0.0, 10.0)
