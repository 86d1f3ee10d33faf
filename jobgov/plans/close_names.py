"""Job names that a misspelled name may have meant.

Two texts that differ by at most ``d`` edits share one of any ``d + 1`` pieces that one of them is cut into, moved by
at most ``d`` characters.  Names are cut into pieces, asked names look their substrings up among them (an
equi-join), and only names that share a piece are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobgov.plans import lookups


def _normal(name: Column) -> Column:
    return F.lower(F.trim(name))


def _piece(length: Column, number: int, count: int) -> tuple[Column, Column]:
    """Start (from 1) and length of one of ``count`` pieces of a text of some length."""
    start = F.floor(length * number / count)
    return (start + 1).cast("int"), (F.floor(length * (number + 1) / count) - start).cast("int")


def close_texts(asked: DataFrame, known: DataFrame, distance: int) -> DataFrame:
    """Pairs (asked, known, distance) of the texts in the columns of these names that are at most ``distance`` edits of a
    character apart.  Null texts are close to nothing."""
    count = distance + 1
    held = known.where("known is not null").select("known").distinct().withColumn("length", F.char_length("known"))
    pieces = held.select("known", "length", F.explode(F.array(*[
        F.struct(F.lit(i).alias("number"), F.substring("known", *_piece(F.col("length"), i, count)).alias("piece"))
        for i in range(count)])).alias("p")).select("known", "length", "p.*")

    own, shifts = F.char_length("asked"), range(-distance, distance + 1)
    lengths = (asked.where("asked is not null").select("asked").distinct()
               .withColumn("length", F.explode(F.sequence(F.greatest(own - distance, F.lit(0)), own + distance))))

    def probe(number: int, shift: int) -> Column:
        start, size = _piece(F.col("length"), number, count)
        inside = (start + shift >= 1) & (start + shift + size <= own + 1)
        return F.when(inside, F.struct(F.lit(number).alias("number"), F.substring("asked", start + shift, size).alias("piece")))

    probes = lengths.select("asked", "length", F.explode(F.array_distinct(F.array_compact(F.array(
        *[probe(i, s) for i in range(count) for s in shifts])))).alias("p")).select("asked", "length", "p.*")
    pairs = probes.join(pieces, ["length", "number", "piece"]).select("asked", "known").distinct()
    return (pairs.withColumn("distance", F.levenshtein("asked", "known", distance))
            .where(F.col("distance").between(0, distance)))


def close_job_names(requests: DataFrame, jobs: DataFrame, distance: int = 2) -> DataFrame:
    """For every requested job name that no job carries, the current names at most ``distance`` edits away: job_name,
    close_name, distance, job_id.  Case and spaces at the ends don't count as edits; empty names are left out."""
    names = lookups.job_ids_by_name(jobs).where("name <> ''").select(
        F.col("name").alias("close_name"), "job_id", _normal(F.col("name")).alias("known"))
    asked = (requests.where("job_name <> ''").select("job_name").distinct()
             .join(names.select(F.col("close_name").alias("job_name")), "job_name", "left_anti")
             .withColumn("asked", _normal(F.col("job_name"))))
    return (asked.join(close_texts(asked, names, distance), "asked").join(names, "known")
            .select("job_name", "close_name", F.col("distance").cast("int").alias("distance"), "job_id"))
