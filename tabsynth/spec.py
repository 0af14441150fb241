"""Column roles of the brand table and of the sampled-row table.

The brand export is one wide table keyed by ``brand_id`` and grouped by
``company_name``.  The lists below fix the role of every column; operators
take column lists as arguments and the jobs pass these defaults.
"""

from __future__ import annotations

ID_COL = "brand_id"
GROUP_COL = "company_name"
NAME_COL = "brand_name"

# Short and long free text, never modelled as features.
SHORT_TEXT_COLS = ["brand_name", "parent_company"]
LONG_TEXT_COLS = ["esg_summary", "accusation", "references_and_links"]
TEXT_COLS = SHORT_TEXT_COLS + LONG_TEXT_COLS

# Declared categorical columns.
CATEGORICAL_COLS = [
    "industry_name",
    "country_of_origin",
    "headquarters_country",
    "demographics_income_level",
    "demographics_geographic_reach",
    "demographics_gender",
    "demographics_lifestyle",
]

# Numeric double columns of the export.
DOUBLE_COLS = [
    "revenues",
    "revenue_billion_usd",
    "employees",
    "customer_loyalty_index",
    "women_board_percent",
    "r_and_d_spend_percent_revenue",
    "ceo_tenure_years",
    "scope12_total",
    "scope_v_revenues",
    "market_cap_billion_usd",
    "emissions_rank",
]

# 0/1 integer flags of the export, in table order.
FLAG_COLS = [
    "deforestation_risk",
    "labor_exploitation_risk",
    "chemical_pollution_risk",
    "supply_chain_greenwashing_risk",
    "positive_innovation_risk",
    "reported_scope",
    "exclusions",
    "age_prenatal",
    "age_0_5",
    "age_6_12",
    "age_teens",
    "age_young_adults",
    "age_seniors",
    "income_low",
    "income_middle",
    "income_high",
    "income_premium",
    "income_snap_support",
    "lifestyle_family",
    "lifestyle_youth",
    "lifestyle_seniors",
    "lifestyle_health_focused",
    "lifestyle_convenience",
    "lifestyle_tech_savvy",
    "lifestyle_sustainability_conscious",
    "online_sales",
    "has_franchises",
    "has_drive_through",
    "owns_fleet",
    "electric_vehicles_percent",
]

# Column order of the export.
BRAND_COLUMNS = (
    [ID_COL, "brand_name", GROUP_COL, "parent_company"]
    + CATEGORICAL_COLS
    + DOUBLE_COLS
    + FLAG_COLS
    + LONG_TEXT_COLS
)

# Columns the sampled rows share with the export.
SAMPLE_DOUBLE_COLS = [
    "revenues",
    "revenue_billion_usd",
    "employees",
    "customer_loyalty_index",
    "women_board_percent",
    "r_and_d_spend_percent_revenue",
    "ceo_tenure_years",
    "market_cap_billion_usd",
]
SAMPLE_FLAG_COLS = FLAG_COLS[:12]
SAMPLE_STRING_COLS = [GROUP_COL, "industry_name", "country_of_origin", "demographics_gender"]

# Heavy-tailed columns that the scalers target.
HEAVY_TAIL_COLS = ["revenues", "scope12_total", "market_cap_billion_usd"]

# Generator features: the declared categories, the true 0/1 flags, and the
# numeric columns (``electric_vehicles_percent`` holds whole percents above 1
# in a few rows, so it is modelled as an integer numeric, not a flag).
MODEL_CATEGORICAL_COLS = CATEGORICAL_COLS
MODEL_FLAG_COLS = [c for c in FLAG_COLS if c != "electric_vehicles_percent"]
MODEL_NUMERIC_COLS = DOUBLE_COLS + ["electric_vehicles_percent"]
MODEL_INTEGER_COLS = ("electric_vehicles_percent",)
