"""The load as Structured Streaming queries.

Each stateful step runs in its own query with its own checkpoint, and
queries hand over through file-sink folders (which Spark reads back exactly
once through their commit log):

    topic -> unpack -> normalise -> null-key split -> first arrival per key -> cleansed folder
                                                 \\-> quarantine folder (ORC)
    cleansed clicks + cleansed items -> stream-stream join -> staging (one partition per micro-batch)
"""
