"""sonicframe: Spark-native preparation and evaluation of audio and audio-text corpora.

The package is a set of plain DataFrame functions:

* ``sources``   - declared-schema readers for manifests, lists, ledgers and media files.
* ``functions`` - Column-level helpers (path parsing, score scaling, keyed draws, vector math).
* ``operators`` - table-level operators (metrics, losses, splits, features, probes, retrieval).
* ``plans``     - end-to-end jobs that read a folder of tables and return one result DataFrame.
* ``streaming`` - Structured Streaming jobs with per-key state.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
