"""tillroll: retail transaction analytics on Spark.

The library lands, profiles, cleans and enriches e-commerce sales records,
answers the sales reports and dashboard requests built on them, and trains
churn and customer-segment models with Spark ML. Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark SQL expressions, so the
work stays inside Catalyst and whole-stage code generation and scales with
the cluster rather than the driver.

Layout:

* ``tillroll.functions``  column expressions (text parsing, missing values)
* ``tillroll.sources``    table readers, landing jobs and table writers
* ``tillroll.operators``  cleaning, enrichment, reports, metrics and models
* ``tillroll.plans``      end-to-end jobs over a folder of input tables
* ``tillroll.streaming``  Structured Streaming jobs over the delivery log
"""

__version__ = "0.1.0"
