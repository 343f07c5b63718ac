"""cardon: incremental loading of a social-assistance data mart on Spark.

The library extracts new and changed grants from a transactional extract with
exact decimal money, cleans and homologates them, restricts them to one
province, sends anomalous and orphan records to a curation table, normalises
the vulnerability index, builds dimensions and a fact table with stable
surrogate keys, and publishes every batch atomically with an audit trail.

Sub-packages:

- ``functions``: Column expressions (text cleaning, money and timestamp
  parsing, cursor predicates).
- ``sources``: declared schemas and typed readers for the source tables, the
  landed office files and JDBC.
- ``operators``: DataFrame-to-DataFrame steps (versions, homologation,
  routing, keys, dimensions, facts, upserts).
- ``plans``: whole jobs over a folder of source tables (mart loads, reports,
  run-log summaries).
- ``streaming``: the same load driven by Structured Streaming over landed files.
"""

__version__ = "0.1.0"
