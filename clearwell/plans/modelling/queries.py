"""Data modelling jobs that read from a directory of input tables.

``destination`` is the warehouse directory to write to. If omitted, the job writes to a temporary
warehouse that exists for the lifetime of the application.
"""

from pyspark.sql import DataFrame, SparkSession

from clearwell.plans.common import n_networks
from clearwell.schema import (
    MEASURE,
    REFERENCE,
    RESULT_TEXT,
    SAMPLE,
    SAMPLED_AT,
    SCALAR_FIELDS,
    SERIES_KEYS,
)
from clearwell.sources.tables import read_table, ensure_parallelism
from clearwell.storage.warehouse import Warehouse
