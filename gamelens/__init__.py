"""gamelens: catalogue analytics for game-store listings on Spark.

The package is organised by layer:

* ``gamelens.sources``   -- reading and writing tables, CSV files and CSV line tables.
* ``gamelens.functions`` -- Column expressions (tokens, ratios, bands, dates, owner ranges).
* ``gamelens.operators`` -- DataFrame -> DataFrame operators built from those expressions.
* ``gamelens.plans``     -- jobs over a data folder: reports, cleaning, features, the
  popularity model, CSV ingestion and crawl-feed analytics.
* ``gamelens.streaming`` -- Structured Streaming jobs over the catalogue and the crawl feed.

Operators never collect data rows to the driver and never create or reconfigure a
session; jobs take their input folder and output folder as arguments.
"""

__version__ = "0.1.0"
