"""sirenflow: demand estimation for emergency-service facilities on Spark.

The library turns a log of geolocated emergency calls and a map of city
facilities into per-station monthly demand, and trains a neural-network
regressor on it. Every step is a DataFrame operator with column names as
parameters, so Catalyst plans the work and it runs unchanged from a laptop
to a large cluster.

Layout:

* ``sources``   - table readers with declared schemas, CSV feed parsing,
                  stage folders and CSV sinks.
* ``functions`` - column expressions: date parsing, calendar fields,
                  great-circle distance, label folding.
* ``operators`` - DataFrame-to-DataFrame building blocks: cleaning,
                  nearest-station search, demand aggregates, feed quality
                  reports, feature preparation and models.
* ``plans``     - jobs over table folders that compose the operators.
* ``streaming`` - Structured Streaming versions of the ingest, matching and
                  counting jobs.
"""

__version__ = "0.1.0"
