"""tripwise: trip-duration analytics on Spark.

Reads taxi trip records (Parquet tables or raw CSV), cleans them with null,
duplicate, range and bounding-box rules, derives calendar and distance
features, and trains, tunes, evaluates, saves and applies linear and
gradient-boosted models that predict how long a trip takes.

Every step is a ``DataFrame -> DataFrame`` transform, a ``Column`` expression
or a stock ``pyspark.ml`` stage, so Catalyst plans the work and Spark runs it
on the executors.

Layout:

* ``tripwise.schema``     column layouts and the city bounding box
* ``tripwise.sources``    Parquet tables, CSV files and raw CSV line tables
* ``tripwise.functions``  column expressions: time parsing, calendar features
* ``tripwise.operators``  cleaning rules, de-duplication, ids, splits, profiles
* ``tripwise.models``     feature vectors, scalers, regressors, metrics
* ``tripwise.plans``      the end-to-end model workflows
* ``tripwise.streaming``  incremental export, de-duplication and scoring
* ``tripwise.jobs``       one ready-made job per report, taking a tables folder
"""

__version__ = "0.1.0"
