"""Medication refill and customer retention analytics on Spark.

The package turns pharmacy order lines and two product dimensions into
refill-adherence features, customer profiles, labelled customer-disjoint
training sets and boosted-tree models, all as DataFrame / MLlib jobs.

Layout:

* ``sources``   - table readers, the CSV export parser, split and prediction sinks
* ``functions`` - column expressions (name cleaning) and exact metrics
* ``operators`` - DataFrame -> DataFrame building blocks (filters, joins,
  history windows, refill and trend features, customer aggregates, encoding,
  splitting, scaling)
* ``models``    - boosted-tree training, tuning, learning curves and TreeSHAP
* ``plans``     - end-to-end jobs composed from the operators
* ``streaming`` - Structured Streaming versions of the ingest and activity jobs
"""

__version__ = "0.1.0"
