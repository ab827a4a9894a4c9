"""DuckDB SQL queries for the feature matrices and the feature catalog."""

from riskloom.plans.cleaning_sql import preprocessing_ctes
from riskloom.plans.ingest_sql import ENRICHED_APPLICATIONS

FEATURE_CATALOG = (
    f"WITH {preprocessing_ctes(f'({ENRICHED_APPLICATIONS})')} SELECT * FROM catalog"
)

FEATURE_MATRICES = (
    f"WITH {preprocessing_ctes(f'({ENRICHED_APPLICATIONS})')} SELECT * FROM matrix"
)
