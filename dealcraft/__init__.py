"""dealcraft: listing feature engineering, model fitting and prediction blending on Spark.

The library turns large tables of classified-ad listings (with their sellers,
listing periods, text and images) into keyed, model-ready feature blocks and
blended predictions.  Every job is a DataFrame-to-DataFrame function; rows are
aligned by key (``split``, ``item_id``), never by position.

Subpackages
-----------
sources    reading and writing tables (listings, periods, images, vectors, predictions)
functions  column expressions (text statistics, dates, numeric transforms)
operators  reusable DataFrame operators (group statistics, lattices, TF-IDF, models, blends)
plans      the named jobs, each a function of ``(spark, data_dir)``
"""

__version__ = "0.1.0"
