"""adcast: feature engineering and deal-probability modelling for classified ads on Spark.

The package turns listing tables (ads, their display periods, photos and earlier
model scores) into per-ad features, fits models on them and blends predictions.
Every step is a DataFrame operator that Spark plans and distributes:

- ``sources``    read the ad tables with fixed schemas, validate, write tables and submissions
- ``functions``  column expressions: text statistics, cleaning, calendar parts, clipping
- ``operators``  DataFrame operators: profiles, group features, encodings, corpus, models, blends, images
- ``plans``      end-to-end jobs over a folder of tables, one function per job
- ``streaming``  the same scoring applied to ads arriving as files
"""

__version__ = "0.1.0"
