"""Point-in-time insurance features for a bank's customers, computed on Apache Spark."""

from covermart.jobs.monthly import backfill, load_history, restate_month, run_month
from covermart.period import Period
from covermart.protection.tokens import Tokenizer
from covermart.sources.catalog import SourceError, Sources
from covermart.sources.feature_table import FeatureTable

__all__ = [
    "FeatureTable",
    "Period",
    "SourceError",
    "Sources",
    "Tokenizer",
    "backfill",
    "load_history",
    "restate_month",
    "run_month",
]
