"""clickpath: ad conversion attribution and per-advertiser install models on Spark.

The package turns raw ad-server logs, clicks and install conversions into
attributed, labelled training data, trains one regularised logistic regression
per advertiser, and reports hold-out quality metrics, all as DataFrame jobs.

Layout:

* ``functions``  column expressions (log field extraction, address distances,
  seeded uniform draws, PMML rendering);
* ``operators``  DataFrame-to-DataFrame building blocks (attribution, dedupe,
  splits, logistic fitting, metrics);
* ``sources``    declared table schemas, readers and writers;
* ``plans``      named end-to-end jobs over a folder of input tables;
* ``streaming``  Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
