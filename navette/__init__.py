"""navette: transit and environmental-sensor analytics on Spark.

The package turns the eleven relational tables of a transit network (lines,
stops, districts, drivers, vehicles, scheduled calls, trips, incidents,
sensors and readings) into three nested document collections with
precomputed summaries, answers fourteen business questions over either
model, and reconciles the two sets of answers to validate the migration.

Modules:

* ``sources``    reading source tables and stored collections, writing
                 collections, JSON backups and CSV results.
* ``functions``  column expressions: time parsing, unit inference, GeoJSON
                 normalization, pollution and ridership bands.
* ``operators``  reusable DataFrame operators: nesting, spatial joins,
                 tolerant table comparison, column profiles.
* ``plans``      the jobs: document builders, relational and document
                 queries, summaries, migration, reports.
* ``streaming``  Structured Streaming ingest, hourly means and upserts.
* ``jobs``       one function per named job, taking (spark, source_dir).
"""

__version__ = "0.1.0"
