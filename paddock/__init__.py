"""paddock: a Spark-native warehouse for motor-racing result feeds.

Raw JSON and CSV feeds land as files. ``paddock`` streams them into append-only
bronze tables (typed, with values that do not fit rescued), cleans them into
silver snapshots and type-2 dimension histories, and builds gold reports such as
season standings and circuit statistics. It also compacts and clusters the tables it
writes. Everything runs as Spark DataFrame, SQL and Structured Streaming jobs.

Sub-packages:

* ``sources``   - feed specifications, schema inference with hints, rescue parsing
* ``streaming`` - incremental ingestion and the stateful streaming jobs
* ``operators`` - reusable DataFrame operators (cleaning, latest-per-key, merges,
  type-2 history, file layout, the versioned table store)
* ``functions`` - column-level helpers (lap-time parsing, classification, dates)
* ``plans``     - the jobs: bronze, silver, gold, reports, lap analytics, data
  quality, models and the end-to-end warehouse run
"""

__all__ = ["session"]
