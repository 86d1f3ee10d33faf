"""The command-line entry lists queries and writes a query's result."""

import tempfile

import pytest

from jobgov.__main__ import main, query_names


def test_lists_every_runner(capsys):
    main(["--list"])
    names = capsys.readouterr().out.split()
    assert names == query_names()
    assert {"answer_request_batch", "recent_failures", "job_lineage"} <= set(names)


def test_writes_the_answers_table(spark, sf0001):
    out = tempfile.mkdtemp(prefix="cli-", dir="/tmp") + "/answers"
    main(["answer_request_batch", sf0001, out])
    written = spark.read.parquet(out)
    assert written.columns == ["request_id", "thread_id", "op", "job_id", "status", "answer"]
    assert written.count() == spark.read.parquet(f"{sf0001}/requests.parquet").count()


def test_rejects_unknown_query():
    with pytest.raises(SystemExit):
        main(["no_such_query", "/nowhere", "/nowhere"])
