"""vitalis: Spark-native cleaning and publishing of occupational-health data.

Raw entity drops are read under declared contracts, rejected rows are quarantined with
a reason, records are deduplicated on business keys, personal identifiers are masked and
hashed, and gold marts (test-order fact, daily KPIs, FHIR-shaped observations) are
published as partitioned Parquet.
"""

__version__ = "0.1.0"
