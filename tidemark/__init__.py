"""tidemark: a PySpark engine for migrating tabular business data and proving it arrived intact.

Subpackages:
  functions  - column expressions (Unicode text handling, ciphers, keyed hashes, canonical JSON)
  operators  - DataFrame operators (quality rules, mapping, protection, catalog, reconciliation,
               audit chains, target loading, profiling, duplicate detection)
  sources    - reading the migration estate, JDBC extraction, Bronze snapshots and manifests
  plans      - runnable jobs over a folder of estate tables, one per report or pipeline step
  streaming  - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
