"""newsflow: news-article search, enrichment, reporting and streaming on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` or ``Column -> Column``
function built from Spark's own DataFrame, SQL and Structured Streaming API, so
the same code runs on a laptop in ``local`` mode and on a cluster.

Packages:

* ``newsflow.functions``  column expressions (text cleaning, tokens, word
  statistics, dates, JSON message codecs)
* ``newsflow.sources``    readers and writers: parquet tables, the article topic
  (Kafka or a folder of message files), CSV folders and the news catalog table
* ``newsflow.operators``  relational operators: normalise, enrich, search,
  decode, reports, windowed counts, sketches, clustering, language id
* ``newsflow.streaming``  Structured Streaming jobs (windowed counts, enrichment)
* ``newsflow.plans``      end-to-end jobs that take ``(spark, data_dir)``
"""

__version__ = "0.1.0"
