"""tabreg: linear regression on tabular data, written as Spark jobs.

The package types raw rows, splits them repeatably, encodes and standardizes
features, fits linear models (minimum-norm least squares or gradient descent),
scores tables and streams, and reports error metrics. Every pass over the data
is a DataFrame job; only bounded model state (one entry per feature slot or
category value) ever reaches the Spark driver.

Layout:
    functions  column expressions (number parsing, split hashing, targets, errors)
    sources    readers and writers (CSV, text lines, labeled points, predictions)
    operators  reusable steps (schema roles, splits, moments, encoders, models, metrics)
    plans      end-to-end jobs over the hourly rental tables and model artefacts
    streaming  Structured Streaming versions of the ingest, scoring and metric jobs
"""

__version__ = "0.1.0"
