"""bankwatch: a Spark-native card-fraud warehouse.

The library turns a bank's daily landed feeds (transaction lines, terminal
snapshots, a passport blacklist) and daily extracts of its clients, accounts
and cards into type-2 dimension histories, insert-only fact tables and a
daily fraud mart. Every step is a DataFrame-to-DataFrame function; I/O sits at
the edges (``bankwatch.sources`` and ``bankwatch.plans.warehouse``).

Sub-packages:

* ``functions``  - column-level helpers (amount parsing, names, minute gaps).
* ``sources``    - feed listings, validation of landed rows, CSV/XLSX/JDBC readers.
* ``operators``  - SCD2 replay and merge, fact loads, enrichment, card-sequence
  features, fraud rules, audits and analytics.
* ``plans``      - compositions: the final warehouse state, the daily load and
  the replay of many days.
* ``streaming``  - Structured Streaming ingest of landed files.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
