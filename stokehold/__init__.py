"""stokehold: boiler-room maintenance paperwork as Spark DataFrames.

The library turns large collections of office documents (PDF manuals,
inventory and checklist workbooks, troubleshooting guides in Word) into
tables: it ingests files in batches or as they land, extracts Word and Excel
tables, cleans headers and cells, drops duplicate rows, applies edits in bulk
and exports the results. Every operator is a function from DataFrames to
DataFrames; state lives in Parquet folders that are always written as new
versions, never over the files a plan reads.

Sub-packages:

* ``functions`` - column expressions (white-space stripping, title keys,
  unique header names, base64 and viewer markup).
* ``sources``   - landing-folder reads, store versions, DOCX/XLSX codecs.
* ``operators`` - file collections, named-table loads, named-table edits,
  sheet views and sheet edits.
* ``plans``     - end-to-end jobs over a folder of tables.
* ``streaming`` - Structured Streaming jobs for files that keep landing.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
