"""martworks: a Spark-native marketplace lake.

Raw order, customer, item, product, seller, payment, review, geolocation
and category files are landed in Bronze, cleaned into typed Silver tables
with a quarantine and a rule report, and built into nine Gold marts with
report queries, KPI measures, ranks and report datasets on top.

Entry points:

* ``martworks.plans.catalog`` - every named query as ``f(spark, raw_root)``.
* ``martworks.plans.jobs`` - the Bronze, Silver, Gold and full-refresh jobs.
* ``martworks.plans.model.Marketplace`` - the lazy lake model to build on.
"""

__version__ = "0.1.0"
