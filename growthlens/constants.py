"""Domains, defaults and fixed business parameters shared by all operators."""

from __future__ import annotations

import datetime as _dt

# Snapshot date of the user table and the usual activity reference date.
AS_OF = _dt.date(2026, 6, 30)
REF_DATE = _dt.date(2026, 6, 15)
# First day of the activity period covered by the logs.
PERIOD_START = _dt.date(2025, 7, 1)

# The six acquisition channels, as spelled in the snapshot.
CHANNELS = (
    "Organic",
    "Referral",
    "Paid Social (Meta/Insta)",
    "Influencer",
    "Google Ads",
    "App Store Search",
)
DEVICES = ("Android", "iOS")
CITY_TIERS = ("Tier 1", "Tier 2/3")
AGE_GROUPS = ("18-24", "25-34", "35-44", "45+")
KYC_STATUSES = ("Verified", "In Progress", "Rejected", "Not Started")
# Identity-check statuses that mean the user started the check.
KYC_STARTED = ("Verified", "In Progress", "Rejected")
# Statuses a single identity-check event can carry.
KYC_EVENT_STATUSES = ("In Progress", "Verified", "Rejected")
YES_NO = ("Yes", "No")
REFERRAL_STATUSES = ("Was Referred", "Referred Others", "None")
CHURN_STATUSES = ("Active", "Churned")

# Canonical spelling of each label column of the snapshot.
LABEL_DOMAINS = {
    "acquisition_channel": CHANNELS,
    "device": DEVICES,
    "city_tier": CITY_TIERS,
    "age_group": AGE_GROUPS,
    "kyc_status": KYC_STATUSES,
    "first_investment": YES_NO,
    "referral_status": REFERRAL_STATUSES,
    "churn_status": CHURN_STATUSES,
}

# Cities whose users are Tier 1 in this app's market.
TIER1_CITIES = ("Karavali", "Sundarpur", "Nilgaon", "Ravipuram", "Meghnagar", "Tarakonda")

# Activation-propensity multipliers by channel, age group, city tier and device.
CHANNEL_MULTIPLIER = {
    "Organic": 1.25,
    "Referral": 1.35,
    "Paid Social (Meta/Insta)": 0.75,
    "Influencer": 0.85,
    "Google Ads": 1.05,
    "App Store Search": 1.10,
}
AGE_MULTIPLIER = {"18-24": 0.9, "25-34": 1.15, "35-44": 1.05, "45+": 0.85}
TIER1_MULTIPLIER, OTHER_TIER_MULTIPLIER = 1.1, 0.95
IOS_MULTIPLIER, OTHER_DEVICE_MULTIPLIER = 1.08, 1.0
PROPENSITY_BOUNDS = (0.02, 0.98)

# Assumed monthly marketing spend per channel, INR.
DEFAULT_MONTHLY_SPEND = {
    "Organic": 150000,
    "Referral": 400000,
    "Paid Social (Meta/Insta)": 1800000,
    "Influencer": 900000,
    "Google Ads": 1200000,
    "App Store Search": 100000,
}

# Unit-economics parameters.
GROSS_MARGIN = 0.70
DAYS_PER_MONTH = 30
CAC_WINDOW_MONTHS = 12
INVESTMENT_BOUNDS = (50, 250000)
DEFAULT_FEE_RATE = 0.008
ENGAGED_QUANTILE = 0.70
ENGAGED_CREDIT = 13.50
CHURN_WINDOW_DAYS = 30
SESSION_BAND_EDGES = (15, 40)

# Column order of the per-user snapshot and its CSV header spelling.
SNAPSHOT_COLUMNS = (
    "user_id",
    "signup_date",
    "acquisition_channel",
    "device",
    "city",
    "city_tier",
    "age_group",
    "kyc_status",
    "first_investment",
    "investment_amount",
    "referral_status",
    "session_count",
    "last_active_date",
    "retention_days",
    "revenue",
    "churn_status",
)
CSV_HEADER = (
    "User_ID",
    "Signup_Date",
    "Acquisition_Channel",
    "Device",
    "City",
    "City_Tier",
    "Age_Group",
    "KYC_Status",
    "First_Investment",
    "Investment_Amount",
    "Referral_Status",
    "Session_Count",
    "Last_Active_Date",
    "Retention_Days",
    "Revenue",
    "Churn_Status",
)

# The snapshot export names users "U" followed by this offset plus the integer key.
USER_ID_PREFIX = "U"
USER_ID_OFFSET = 100000
