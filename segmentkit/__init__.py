"""segmentkit: customer segmentation and retention analytics on Spark.

The package turns a retailer's customer extract into a cleaned model
snapshot, profiles it, segments customers with a reproducible k-means,
projects the segments with PCA, enriches them with household attributes
and explains every segment (personas, z-scores, lift, passport heat).
Everything that touches customer rows is a Spark DataFrame plan; only
small fitted state (means, cut points, centres, loadings) ever reaches
the Python driver.

Layout
------
``sources``    reading tables, dated snapshots with atomic replace, exports
``functions``  column expressions (strict number parsing, safe statistics)
``operators``  reusable DataFrame operators (features, profiling, models,
               segment explanation, data quality, extract history)
``streaming``  Structured Streaming jobs over arriving extract loads
``plans``      the end-to-end jobs, each a function of (spark, tables_root)
"""

__version__ = "0.1.0"
