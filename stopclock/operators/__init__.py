"""DataFrame-to-DataFrame transformations, independent of where a feed is stored.

Most are lazy. Those that reuse an intermediate result materialize it eagerly to ``spark.checkpoint.dir``.
"""
