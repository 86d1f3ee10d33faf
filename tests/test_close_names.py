"""Close job names against comparing all pairs."""

import random

from jobgov import runners
from jobgov.plans import lookups
from jobgov.plans.close_names import close_texts
from jobgov.sources.tables import GovernanceTables, read_table
from tests.compare import assert_same_rows, spark_rows


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_every_close_pair_is_found(spark):
    rng = random.Random(9)
    texts = {"".join(rng.choices("abé", k=rng.randint(0, 9))) for _ in range(250)}
    asked, known = sorted(texts)[::2], sorted(texts)[::3]
    for distance in (1, 2):
        got = close_texts(spark.createDataFrame([(t,) for t in [*asked, None]], "asked string"),
                          spark.createDataFrame([(t,) for t in [*known, None]], "known string"), distance)
        assert_same_rows([(r.asked, r.known, r.distance) for r in got.collect()],
                         [(a, b, edits(a, b)) for a in asked for b in known if edits(a, b) <= distance])


def test_names_of_requests(spark, data_root):
    base = f"{data_root}/odd"
    names = {r.name: r.job_id for r in lookups.job_ids_by_name(GovernanceTables.from_dir(spark, base).jobs).collect() if r.name}
    asked = {r.job_name for r in read_table(spark, base, "requests").collect() if r.job_name} - names.keys()
    low = lambda s: s.strip(" ").lower()
    want = [(a, b, edits(low(a), low(b)), job) for a in asked for b, job in names.items()
            if abs(len(low(a)) - len(low(b))) <= 2 and edits(low(a), low(b)) <= 2]
    assert want
    assert_same_rows(spark_rows(runners.close_job_names(spark, base)), want)
