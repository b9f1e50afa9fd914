"""adledger: advertising-data jobs on Spark DataFrames.

The library reprices ad-server delivery against a media plan, deduplicates
change histories, upserts restated DSP reports, attaches UTM tags from
trafficking sheets, unions tables whose schemas drift, builds platform and
cross-platform marts and reconciles the results.  Every operator is a
``DataFrame -> DataFrame`` function built from Spark's own expressions, so
Catalyst plans, prunes and pushes filters down for us.

Packages:

* ``functions``  column expressions shared by the operators (regex, keys)
* ``sources``    table readers, a table catalog over a folder, sheet headers
* ``operators``  the table operators, grouped by business area
* ``plans``      end-to-end jobs over a folder of Parquet tables
* ``streaming``  the DSP feed merged as a stream of pulls
"""

__version__ = "0.1.0"
