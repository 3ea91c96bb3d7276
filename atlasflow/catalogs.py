"""Domain constants of the migration warehouse.

These values define the warehouse's fixed catalogs and the code tables used
to decode the household survey.  They are stated once here and every job
reads them from this module.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Home country and the rival used in pair comparisons.
HOME_NAME = "Meridia"
HOME_ISO = "MX"
HOME_REGION = "Northreach"
RIVAL_NAME = "Caldora"
HOME_ASYLUM_CODE = "MEX"

# Years of the periods catalog (period_id counts from 1 in this order).
PERIOD_YEARS = list(range(2015, 2025))

# Socioeconomic levels, in id order.
LEVELS = ["Low", "Lower-Middle", "Middle", "Upper-Middle", "High"]
DEFAULT_LEVEL = "Middle"

# Motive categories, in id order.
CATEGORIES = ["Economic", "Political", "Security", "Social"]

# Motive catalog, in id order: (motive name, category name).
MOTIVES = [
    ("Job search", "Economic"),
    ("Better quality of life", "Economic"),
    ("Extreme poverty", "Economic"),
    ("Political persecution", "Political"),
    ("Armed conflict", "Political"),
    ("Lack of freedoms", "Political"),
    ("Violence or insecurity", "Security"),
    ("Organized crime violence", "Security"),
    ("Direct threats", "Security"),
    ("Family reunification", "Social"),
    ("Access to education", "Social"),
    ("Access to healthcare", "Social"),
    ("Other", "Social"),
    ("Not specified", "Social"),
]
DEFAULT_MOTIVE = "Other"

# Base risks, in id order: (description, type).
BASE_RISKS = [
    ("Dangerous border crossings", "Physical"),
    ("Dehydration and heat exposure", "Physical"),
    ("Drowning", "Physical"),
    ("Immigration detention", "Legal"),
    ("Deportation", "Legal"),
    ("Labor exploitation", "Economic"),
    ("Extortion by criminal groups", "Economic"),
    ("Discrimination and xenophobia", "Social"),
    ("Family separation", "Social"),
]

# Impacts, in id order: (type, description).
IMPACTS = [
    ("Social", "Increased demand for healthcare services"),
    ("Social", "Greater cultural diversity in host communities"),
    ("Social", "Pressure on local education systems"),
    ("Economic", "Labor force contribution to productive sectors"),
    ("Economic", "Remittances sent to countries of origin"),
    ("Economic", "Increased housing demand"),
]

# Declared orders of the warehouse's enumerated columns.
RISK_TYPES = ["Physical", "Legal", "Economic", "Social"]
IMPACT_TYPES = ["Social", "Economic"]
SEXES = ["Male", "Female", "Other"]
STATUSES = ["In transit", "Established", "Returned", "Deported"]
AUDIT_ACTIONS = ["Insert", "Update", "Delete"]
SURVEY_CATEGORIES = ["Economic", "Political", "Security", "Social", "Other"]

# Survey code tables: sex (p4_6), motive and category (p4_9),
# residence status (cond_resid) and locality size as level (tam_loc).
SEX_CODES = {1: "Male", 2: "Female"}
DEFAULT_SEX = "Other"
MOTIVE_CODES = {
    1: "Job search", 2: "Family reunification", 3: "Access to education",
    4: "Political persecution", 5: "Violence or insecurity",
    6: "Better quality of life", 7: "Access to healthcare", 8: "Other",
    9: "Not specified",
}
CATEGORY_CODES = {
    1: "Economic", 6: "Economic", 2: "Social", 3: "Social", 7: "Social",
    4: "Political", 5: "Security", 8: "Other", 9: "Other",
}
DEFAULT_CATEGORY = "Social"
STATUS_CODES = {1: "Established", 2: "Returned"}
DEFAULT_STATUS = "Established"
LEVEL_CODES = {1: "Upper-Middle", 2: "Middle", 3: "Lower-Middle", 4: "Low"}
DESTINATION_VARIABLE = "p4_7c"
DEFAULT_DESTINATION = "Other"

# Keyword rules that type a cause of death; the first matching rule wins.
RISK_KEYWORD_RULES = [
    ("Physical", ["drown", "water", "vehicle", "accident", "exposure", "heat",
                  "hypotherm", "shoot", "violen", "attack", "murder", "assault"]),
    ("Legal", ["detain", "deport", "legal"]),
    ("Economic", ["exploit", "labour", "work"]),
]
DEFAULT_RISK_TYPE = "Physical"
RISK_DESCRIPTION_MAX = 249

# Atomic risk tags, in vocabulary order.  Labels combine them with commas,
# and some tags contain commas themselves, so tags are found by substring.
RISK_TAGS = [
    "Drowning",
    "Violence",
    "Sickness / lack of access to adequate healthcare",
    "Vehicle accident / death linked to hazardous transport",
    "Harsh environmental conditions / lack of adequate shelter, food, water",
    "Accidental death",
    "Mixed or unknown",
]

# Source labels of the statistics table.
SOURCE_WB_API = "WB_API"
SOURCE_WB_CSV = "WB_CSV"
SOURCE_WORLDPOP = "WORLDPOP"
SOURCE_UNDESA = "UNDESA"
STAT_SOURCES = [SOURCE_WB_API, SOURCE_WB_CSV, SOURCE_WORLDPOP, SOURCE_UNDESA]
LOAD_SOURCE_STATS = "IOM / World Data"
LOAD_SOURCE_DEMOGRAPHICS = "UNHCR"

NET_MIGRATION_SERIES = "SM.POP.NETM"
INDICATOR_YEARS = (2015, 2023)
STATISTICS_FIRST_YEAR = 2015
SURVEY_YEARS = (2015, 2024)
INCIDENT_YEARS = (2014, 2024)
DEFAULT_AGE = 28
AGE_RANGE = (0, 120)
MAX_PAGES = 50
RISK_BLOCK = 10
IMPACT_CAP = 50
MIGRATION_READ_CAP = 5000

# Column lengths of the warehouse schema.
COUNTRY_NAME_MAX = 150
ISO_CODE_MAX = 10

# The six published views, in publication order.
PUBLISHED_VIEWS = [
    "vw_top_motives", "vw_origin_countries", "vw_international_comparison",
    "vw_migrant_risks", "vw_impacts_on_home", "vw_demographic_profile",
]

# Warehouse tables, parents before children.
WAREHOUSE_TABLES = [
    "regions", "countries", "motive_categories", "motives", "periods",
    "socioeconomic_levels", "risks", "impacts", "migrants", "migrations",
    "migration_risk", "migration_impact", "global_statistics", "audit",
]


def periods(spark: SparkSession) -> DataFrame:
    """periods(period_id, year): one row per catalog year."""
    rows = [(i + 1, y) for i, y in enumerate(PERIOD_YEARS)]
    return spark.createDataFrame(rows, "period_id BIGINT, year INT")


def socioeconomic_levels(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, d) for i, d in enumerate(LEVELS)]
    return spark.createDataFrame(rows, "level_id BIGINT, description STRING")


def motive_categories(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, n) for i, n in enumerate(CATEGORIES)]
    return spark.createDataFrame(rows, "category_id BIGINT, name STRING")


def motives(spark: SparkSession) -> DataFrame:
    cat_id = {n: i + 1 for i, n in enumerate(CATEGORIES)}
    rows = [(i + 1, n, cat_id[c]) for i, (n, c) in enumerate(MOTIVES)]
    return spark.createDataFrame(rows, "motive_id BIGINT, name STRING, category_id BIGINT")


def base_risks(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, d, t) for i, (d, t) in enumerate(BASE_RISKS)]
    return spark.createDataFrame(rows, "ord BIGINT, description STRING, type STRING")


def impacts(spark: SparkSession) -> DataFrame:
    rows = [(i + 1, t, d) for i, (t, d) in enumerate(IMPACTS)]
    return spark.createDataFrame(rows, "impact_id BIGINT, type STRING, description STRING")



def code_map(mapping: dict) -> "F.Column":
    """A literal map column from a small code table."""
    items = []
    for key, value in mapping.items():
        items.extend([F.lit(key), F.lit(value)])
    return F.create_map(*items)

#: The warehouse's raw input tables.
RAW_TABLES = (
    "country_payloads", "indicator_pages", "indicator_wide", "population_series", "survey_codebook", "migrant_stock",
    "incident_lines", "demographic_pages", "survey_responses", "record_edits",
)
