"""Streams fed in several files and stopped midway equal the batch queries."""

import os
import shutil
import tempfile
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from jobgov.session import configure

PARTS = 4


def split(base, table, landing, parts=PARTS):
    """Write ``table`` as ``parts`` files in arrival order; return their paths.

    Requests and questions arrive in request order, so they are split in
    that order (one of the small tables stores them shuffled).
    """
    t = pq.read_table(f"{base}/{table}.parquet")
    if table in ("requests", "questions"):
        t = t.sort_by("request_id")
    step = -(-t.num_rows // parts)
    os.makedirs(f"{landing}/{table}", exist_ok=True)
    files = []
    for i in range(parts):
        f = f"{landing}/staged-{table}-{i}.parquet"
        pq.write_table(t.slice(i * step, step), f)
        # Arrival order is file modification order: make it unambiguous.
        os.utime(f, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
        files.append(f)
    return files


def feed(files, landing, table, upto):
    for f in files[:upto]:
        dst = f"{landing}/{table}/{os.path.basename(f)}"
        if not os.path.exists(dst):
            os.link(f, dst)


def run_in_two_halves(spark, base, table, start):
    """Feed half the files, run to completion, stop; feed the rest, restart."""
    landing = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    files = split(base, table, landing)
    feed(files, landing, table, PARTS // 2)
    start(f"{landing}/{table}", out).awaitTermination()
    feed(files, landing, table, PARTS)
    start(f"{landing}/{table}", out).awaitTermination()
    return out


@pytest.fixture(params=["sf0.01", "odd"])
def base(request, data_root):
    return f"{data_root}/{request.param}"


def test_a_text_that_comes_back_is_stored_once(spark, tmp_path):
    """Also when the texts of a file take more than 64 MB together."""
    configure(spark)
    text = F.concat(F.floor(F.col("id") / 10).cast("string"), F.repeat(F.lit("abcdefghi\n"), 300_000))
    spark.range(0, 300, 1, 1).select(text.alias("answer")).write.parquet(f"{tmp_path}/answers")
    file, = tmp_path.glob("answers/*.parquet")
    columns = [pq.ParquetFile(file).metadata.row_group(i).column(0) for i in range(pq.ParquetFile(file).num_row_groups)]
    assert sum(c.total_uncompressed_size for c in columns) < 100_000_000
