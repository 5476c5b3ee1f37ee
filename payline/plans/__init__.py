"""Jobs: compositions of operators that read the store, write results and return them.

Each module also exposes one function per registered query, taking
``(spark, base)`` where ``base`` is the folder holding the input tables.
Those functions run the job with its standard parameters in a fresh
workspace under the shared checkpoint folder.
"""
