"""pairmill: Spark jobs that turn threaded comment dumps into chat training data.

The package mines (parent comment, reply) pairs from sharded comment tables, cleans
and deduplicates them, splits them reproducibly into train and validation sets and
writes JSON lines. Further jobs render pairs and chat requests as chat-template text,
tokenize them, assign training batches, run batch generation and scoring with a
user-supplied model, and maintain incremental (streaming) versions of the build.

Layout:

- ``functions``: Column -> Column expressions (text masks, score parsing, chat rendering).
- ``sources``: readers and writers (shard listings, comment scans, pair files, versioned tables).
- ``operators``: DataFrame -> DataFrame steps (filters, thread joins, top-k,
  dedup, ranks).
- ``plans``: whole jobs assembled from operators, each runnable as ``job(spark, tables_dir)``.
- ``streaming``: Structured Streaming versions of the build and of request rendering.

``python -m pairmill build|prepare`` runs the dataset build or the training preparation.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
