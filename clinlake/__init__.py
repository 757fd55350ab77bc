"""clinlake: a PySpark clinical analytics engine.

FHIR R4 bundles and staged CSV deliveries are flattened into four bronze
tables (patients, encounters, conditions, medications), typed by staging
views, refined into population-health marts and served as named queries,
dashboard datasets, quality reports and streaming jobs. Every step is a
DataFrame function built from Spark's own operators.
"""

__version__ = "0.1.0"
