"""gridlens: device-outage, ping-gap, bid-modelling and message-stream analytics on PySpark.

Everything is expressed with DataFrames, ``pyspark.ml`` and Structured Streaming so
that Catalyst plans the work and it scales out with the cluster:

* ``gridlens.sources``   - readers for the raw extracts and report/model sinks
* ``gridlens.functions`` - column functions (time parsing, numeric text, JSON)
* ``gridlens.operators`` - reusable DataFrame operators (pairing, gaps, metrics, models)
* ``gridlens.plans``     - the named reports and jobs, each a function of (spark, data_dir)
* ``gridlens.streaming`` - the streaming forms of the reports and the message pipeline
"""

__version__ = "0.1.0"
