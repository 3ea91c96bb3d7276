"""Reference SQL (DuckDB dialect) by query name, for the tests.

Each statement reads the raw tables registered as views under their own
names.  Only queries whose result plain SQL states exactly are listed.
"""

from atlasflow.plans.extract import (
    POPULATION_EXTRACT_SQL, STOCK_EXTRACT_SQL, SURVEY_DECODE_SQL, WIDE_INDICATOR_EXTRACT_SQL,
)
from atlasflow.plans.clean import CLEAN_SURVEY_SQL
from atlasflow.plans.insights import STOCK_TOP_CORRIDORS_SQL

ORACLE_SQL: dict[str, str] = {
    "extract_population": POPULATION_EXTRACT_SQL,
    "extract_migrant_stock": STOCK_EXTRACT_SQL,
    "extract_wide_indicator": WIDE_INDICATOR_EXTRACT_SQL,
    "decode_survey": SURVEY_DECODE_SQL,
    "stock_top_corridors": STOCK_TOP_CORRIDORS_SQL,
    "clean_survey": CLEAN_SURVEY_SQL,
}
