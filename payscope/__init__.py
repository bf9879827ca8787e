"""payscope: yearly occupational wage analytics on Spark.

The package reads yearly wage extracts (already split into positional string
fields, or as raw CSV text lines), cleans them, and answers three families of
questions over every release year at once:

* wage rankings -- average pay per occupation or industry, ranked per year;
* salary bands -- four (or k) bands seeded at the quartile midpoints of the
  ranked averages, assigned in one pass or refined by k-means;
* wage trends -- penalised regression lines of average wage on year, used to
  forecast and backtest each occupation's pay.

Modules:

``functions``  column expressions (token parsing, release years, formats)
``sources``    readers for extract tables, CSV text lines and training files
``operators``  DataFrame -> DataFrame building blocks
``sinks``      ordered text, LIBSVM and report writers
``plans``      end-to-end reports reading a folder of tables
``streaming``  incremental ingestion and refresh of rankings and bands
"""

__version__ = "0.1.0"
