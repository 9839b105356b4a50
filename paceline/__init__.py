"""paceline: race-result and survey analytics as Spark jobs.

The package turns stored marathon result pages (HTML), race-catalogue and
event-result pages (XML) and a workplace mental-health survey into typed
tables, and answers questions about them with DataFrame, Spark SQL and
Spark ML plans:

* ``sources``    - table schemas, readers, page parsers and sinks
* ``functions``  - Column-level helpers (time parsing, text cleaning, keys)
* ``operators``  - reusable DataFrame building blocks (rates, shares,
                   latest-per-key, segment unpivot, sketches, components)
* ``plans``      - the analyses themselves (races, survey, ingest, models)
* ``streaming``  - Structured Streaming versions of the ingest jobs
* ``jobs``       - one ``(spark, root)`` function per named job, reading the
                   tables under ``root``
"""

__version__ = "0.1.0"
