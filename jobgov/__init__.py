"""Job governance analytics on Apache Spark.

Answers questions about data-platform jobs -- who created a job, how its
latest run went, which runs failed recently, whether it meets a duration
limit, what its tasks depend on, when it is scheduled and which tables it
reads and writes -- over four exported governance tables: job definitions,
the run timeline, task definitions and table lineage.

Every query is a lazy DataFrame transformation that answers for all jobs at
once; the request-answering jobs join a whole table of requests to those
results instead of issuing one Spark job per question.
"""

__version__ = "0.1.0"
