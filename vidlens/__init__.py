"""vidlens: video and channel metadata analytics on Spark.

The package turns collected per-channel video lines and stored video-platform
API responses into engagement averages, above-average title selections, title
vocabularies, per-channel word-count vectors and k-means channel clusterings.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark
SQL expressions, so Catalyst plans, prunes and pushes down the work and the same
code runs on a laptop and on a large cluster.

Sub-packages:

* ``functions``  column expressions (line splitting, tokenising, JSON shapes)
* ``sources``    readers and writers of tables, text files and reports
* ``operators``  the data operators (parsing, engagement, text, clustering, ...)
* ``plans``      end-to-end jobs that compose operators and write outputs
* ``streaming``  Structured Streaming ingest of stored responses
"""

__version__ = "0.1.0"
