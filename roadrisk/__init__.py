"""Road-collision analytics on Spark.

Loads, cleans and profiles tables of accident reports, ranks their causes and conditions, finds
patterns by hour and weekday, flags high-risk areas, curates report versions, ingests uploaded CSV
files, and trains, evaluates and applies random-forest models for area risk and injury severity.
Everything is a plain function over ``DataFrame`` or ``Column``, so Catalyst plans the work.
"""

__version__ = "0.1.0"
